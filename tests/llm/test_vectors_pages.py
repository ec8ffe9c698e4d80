"""Near-duplicate embeddings against all pairs, and the main text of hand-written pages."""

from __future__ import annotations

import numpy as np
import pytest

from mailyard.llm.pages import extract_text, main_text
from mailyard.llm.vectors import link_vectors


@pytest.mark.parametrize("cell_rows", [2000, 20])
def test_vector_links_match_all_pairs(spark, cell_rows):
    random = np.random.default_rng(4)
    centres = random.normal(size=(6, 8))
    rows = [(i, [float(x) for x in (centres[i % 6] + random.normal(0, 0.35, 8)).astype(np.float32)], i % 2)
            for i in range(150)]
    rows += [(200 + i, rows[3][1], 1) for i in range(30)]  # copies of one vector
    odd = [(300, None, 1), (301, [0.0] * 8, 1), (302, [float("nan")] * 8, 1), (303, rows[0][1], None),
           (304, [None] * 8, 0), (305, [1.0, 2.0], 0), (306, [], 0)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int"), 0.93, cell_rows).collect()}
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels, ids = np.array([r[2] for r in rows]), np.array([r[0] for r in rows])
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels[None, :])
    group = ids.copy()
    for _ in ids:
        group = np.where(near, group[None, :], 10 ** 6).min(axis=1)
    expected = {int(i): (int(n) - 1, int(g)) for i, n, g in zip(ids, near.sum(axis=1), group)}
    assert near.sum() > len(ids) * 2
    assert found == expected | {i: (0, i) for i, _, _ in odd}


def test_no_vectors(spark):
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_main_text_leaves_page_furniture_out(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
      <header><h2>Site</h2></header><nav><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul></nav>
      <div class="cookie notice">We use cookies on this made-up page, accept them all.</div>
      <article><header><h1>A &amp; B</h1></header><p><b>First
      paragraph<br>goes on</b> here.<p>Second &eacute;t&eacute;.<script>var t="</p>";</script>
      <form><input name=q>Search</form><ul><li>Item one<li>Item two</ul></article>
      <section id="comments"><p>A reader's comment that is rather long and dense.</p></section>
      <aside>Aside</aside><footer>&copy; Site</footer></body></html>"""
    text = "A & B\nFirst paragraph goes on here.\nSecond été.\nItem one\nItem two"
    assert main_text(page) == text
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", ""), (4, "w", "just < text")],
                                 "page_id long, url string, html string")
    assert [tuple(r) for r in extract_text(rows).orderBy("page_id").collect()] == [
        (1, "u", text, len(text)), (2, None, "", 0), (3, "v", "", 0), (4, "w", "just < text", 11)]


@pytest.mark.parametrize("around", ["<article>{}</article>", "<div id=page><div>{}</div></div>", "{}"])
def test_uneven_sections_belong_to_one_article(around):
    long, short = "A long made-up sentence of it. " * 13, "A short made-up sentence of it. " * 4
    parts = ["Title", "First", *[long.strip()] * 6, "Second", *[short.strip()] * 6, "Item one", "Item two", "A quote."]
    inner = (f"<h1>Title</h1><section><h2>First</h2>{f'<p>{long}</p>' * 6}</section>"
             f"<section><h2>Second</h2>{f'<p>{short}</p>' * 6}</section>"
             "<ul><li>Item one<li>Item two</ul><blockquote>A quote.</blockquote>")
    links = "<div><ul>" + "<li><a href=/a>Another page</a>" * 9 + "</ul></div>"
    assert main_text(f"<body>{links}{around.format(inner)}{links}</body>").split("\n") == parts


@pytest.mark.parametrize("page", [
    '<div class="content has-sidebar">{}</div>', '<article class="post with-comments">{}</article>',
    '<div class="content search"><main>{}</main></div>', '<form id=search>{}</form>'])
def test_furniture_words_never_drop_the_article(page):
    inner = '<header class="entry-header"><h1>Title</h1></header><p>The made-up text of a page.</p>'
    inner = inner if "article" in page or "main" in page else inner.replace("header", "div")
    rest = '<div class="cookie-notice">Cookies!</div><div id="comments"><article>A long comment. </article></div>'
    assert main_text(f"<body>{page.format(inner)}{rest}</body>") == "Title\nThe made-up text of a page."


@pytest.mark.parametrize("names", [("site-footer", "left-sidebar", "ad-slot", "comment-list"), ("", "", "", "")])
@pytest.mark.parametrize("title", ["<h1>Title</h1>", ""])
def test_text_beside_the_article_is_left_out(names, title):
    sentence = "A made-up sentence of this article, which says a little more. "
    article = f"<div>{title}{f'<p>{sentence * 4}</p>' * 5}<p>Short end.</p></div>"
    footer, sidebar, advert, comments = (f'<div class="{name}">{text}</div>' for name, text in zip(names, [
        "Made-up Site, all rights reserved", "<a href=/a>One</a> and <a href=/b>another page</a>", "Buy this now!", "Nice!"]))
    text = main_text(f"<body><div>{sidebar}{article}{advert}</div>{comments}{footer}</body>")
    assert text.split("\n") == ["Title"] * bool(title) + [(sentence * 4).strip()] * 5 + ["Short end."]


def test_comments_inside_an_article_are_left_out():
    comments = '<div class="comment-list"><p>A long made-up comment of a reader.</p></div>'
    assert main_text(f"<body><article><h1>Title</h1><p>Text.</p>{comments}</article></body>") == "Title\nText."


def test_title_and_author_above_the_text_stay():
    text = "A made-up sentence of this article. " * 6
    page = f"<div>Menu</div><h1>Title</h1><div>By Ann</div><div>{f'<p>{text}</p>' * 4}</div><div>Made-up Site</div>"
    assert main_text(f"<body>{page}</body>").split("\n") == ["Title", "By Ann", *[text.strip()] * 4]
