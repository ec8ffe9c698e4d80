"""PageRank and connected groups against brute-force computations on the driver."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailyard.operators.graph import connected_groups, graph_edges, graph_nodes, pagerank
from mailyard.plans.archive import messages
from datafolders import data_path


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def parsed(spark, request):
    return messages(spark, data_path(request.param)).select("sender", "recipients").cache()


def brute_force_pagerank(nodes, edges):
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    weights = np.zeros((n, n))
    for src, dst, w in edges:
        weights[index[src], index[dst]] += w
    out = weights.sum(axis=1)
    transition = np.zeros((n, n))
    for u in range(n):
        transition[u] = weights[u] / out[u] if out[u] > 0 else 1.0 / n
    # rank = 0.15/n + 0.85 * transition^T rank, solved exactly.
    matrix = np.eye(n) - 0.85 * transition.T
    rank = np.linalg.solve(matrix, np.full(n, 0.15 / n))
    return {node: rank[index[node]] for node in nodes}


@pytest.mark.parametrize("heavy_out_edges", [1_000_000, 3])
def test_pagerank_matches_exact_solution(parsed, heavy_out_edges):
    # A small threshold sends every source with more than three out-edges down the
    # broadcast path for hot sources.
    nodes = [r[0] for r in graph_nodes(parsed).collect()]
    edges = [(r["src"], r["dst"], r["w"]) for r in graph_edges(parsed).collect()]
    expected = brute_force_pagerank(nodes, edges)
    got = {r["address"]: r["rank"] for r in pagerank(parsed, heavy_out_edges=heavy_out_edges).collect()}
    assert got.keys() == expected.keys()
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for node, rank in expected.items():
        assert abs(got[node] - rank) <= 1e-3 * rank, node


def test_groups_match_union_find(parsed):
    nodes = [r[0] for r in graph_nodes(parsed).collect()]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in graph_edges(parsed).collect():
        a, b = find(r["src"]), find(r["dst"])
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    expected = {}
    for group in members.values():
        smallest = min(group, key=lambda s: s.encode("utf-8"))
        for n in group:
            expected[n] = (smallest, len(group))
    got = {r["address"]: (r["group"], r["group_size"]) for r in connected_groups(parsed).collect()}
    assert got == expected


def test_sender_without_recipients_is_its_own_group(spark):
    rows = spark.createDataFrame([("Lone <lone@x.test>", []), ("a@x.test", ["b@x.test"])],
                                 "sender string, recipients array<string>")
    got = {r["address"]: (r["group"], r["group_size"]) for r in connected_groups(rows).collect()}
    assert got == {"lone@x.test": ("lone@x.test", 1), "a@x.test": ("a@x.test", 2),
                   "b@x.test": ("a@x.test", 2)}


def test_long_chain_needs_few_rounds(spark):
    # A 400-node path named in sorted order (diameter 399) and a separate triangle.
    chain = [f"n{i:04d}@x.test" for i in range(400)]
    rows = [(chain[i], [chain[i + 1]]) for i in range(len(chain) - 1)]
    rows += [("t1@y.test", ["t2@y.test"]), ("t2@y.test", ["t3@y.test"]), ("t3@y.test", ["t1@y.test"])]
    df = spark.createDataFrame(rows, "sender string, recipients array<string>")
    got = {r["address"]: (r["group"], r["group_size"])
           for r in connected_groups(df, max_rounds=30).collect()}
    expected = {a: (chain[0], 400) for a in chain}
    expected.update({t: ("t1@y.test", 3) for t in ["t1@y.test", "t2@y.test", "t3@y.test"]})
    assert got == expected


def test_groups_fail_loudly_when_rounds_run_out(spark):
    chain = [f"m{i:03d}@x.test" for i in range(64)]
    df = spark.createDataFrame([(chain[i], [chain[i + 1]]) for i in range(63)],
                               "sender string, recipients array<string>")
    with pytest.raises(RuntimeError):
        connected_groups(df, max_rounds=1).collect()


def test_pagerank_rounds_read_edges_without_a_shuffle(spark, monkeypatch):
    from mailyard.operators import graph
    plans = []
    materialize = graph._materialize

    def keep_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(graph, "_materialize", keep_plan)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        graph.pagerank(messages(spark, data_path("sf0.001")).select("sender", "recipients")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # The cached edge table (s, d, share) is scanned in every round.
    rounds = [plan for plan in plans if "InMemoryTableScan [s#" in plan]
    assert rounds
    for plan in rounds:
        lines = [line.strip() for line in plan.splitlines()]
        scan = next(i for i, line in enumerate(lines) if "InMemoryTableScan [s#" in line)
        # The cached edges feed the join through a sort only, never through an exchange.
        assert "Sort" in lines[scan - 1] and "Exchange" not in lines[scan - 1]
