"""DuckDB SQL stating what the listing-based import queries return (view ``mail_files``)."""

_SEGMENTS = "list_filter(string_split(path, '/'), lambda s: s <> '')"

LABEL_MAILBOXES = f"""
SELECT path, {_SEGMENTS}[-3] AS person, {_SEGMENTS}[-2] AS folder FROM mail_files
"""

DROP_EMPTY = """
SELECT path, modified_at, length, raw FROM mail_files WHERE octet_length(raw) > 0
"""

_CURRENT = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY path
                               ORDER BY modified_at DESC, length DESC, raw DESC) AS rank_in_path
  FROM mail_files) WHERE rank_in_path = 1
"""

IMPORT_SUMMARY = f"""
SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE octet_length(raw) > 0) AS BIGINT) AS imported,
       CAST(count(*) FILTER (WHERE octet_length(raw) = 0) AS BIGINT) AS failed
FROM ({_CURRENT})
"""

IMPORT_MAILDIR = f"""
SELECT sha256(path) AS id, path, {_SEGMENTS}[-3] AS person, {_SEGMENTS}[-2] AS folder, raw
FROM ({_CURRENT}) WHERE octet_length(raw) > 0
"""

VERIFY_IMPORT = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC NULLS LAST, length DESC NULLS LAST, raw DESC NULLS LAST) AS r
  FROM mail_files),
current_files AS (SELECT path, length AS listed_bytes, raw FROM ranked WHERE r = 1),
paths AS (SELECT path FROM current_files UNION SELECT path FROM mail_rows WHERE path IS NOT NULL),
checked AS (
  SELECT p.path, any_value(f.listed_bytes) AS listed_bytes, count(m.id) AS stored_rows, count(m.id) FILTER (m.raw = f.raw) AS matching_rows
  FROM paths p LEFT JOIN current_files f ON f.path = p.path LEFT JOIN mail_rows m ON m.path = p.path GROUP BY p.path)
SELECT *, CASE WHEN listed_bytes IS NULL THEN 'deleted' WHEN listed_bytes = 0 THEN 'empty' WHEN stored_rows = 0 THEN 'missing'
  WHEN matching_rows = 0 THEN 'outdated' WHEN stored_rows > 1 THEN 'repeated' ELSE 'ok' END AS status FROM checked
"""
