"""DuckDB SQL stating what the statistics over ``parsed_messages`` return.

Each constant is a query over a view named ``parsed_messages`` and is compared with the
Spark query of the same name in the tests. Calendar parts are taken in UTC
(``timezone('UTC', sent_at)``); DuckDB numbers weekdays from Sunday = 0, hence ``+ 1``.
"""

_UTC = "timezone('UTC', sent_at)"
_THREAD = (r"regexp_replace(regexp_extract(coalesce(subject, ''), "
           r"'^(?:\[[^\]]*\]\s*|Re:\s*)*([^\r\n]*)', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')")
_BARE = "CASE WHEN regexp_matches(sender, '<.*>') THEN regexp_extract(sender, '<(.*)>', 1) ELSE sender END"

COUNT_BY_YEAR = f"""
SELECT CAST(year({_UTC}) AS INT) AS year, CAST(count(*) AS BIGINT) AS n
FROM parsed_messages WHERE sent_at IS NOT NULL GROUP BY 1
"""

COUNT_BY_MONTH = f"""
SELECT CAST(year({_UTC}) AS INT) AS year, CAST(month({_UTC}) AS INT) AS month,
       CAST(count(*) AS BIGINT) AS n
FROM parsed_messages WHERE sent_at IS NOT NULL GROUP BY 1, 2
"""

COUNT_BY_DATE = f"""
SELECT CAST({_UTC} AS DATE) AS date, CAST(count(*) AS BIGINT) AS n
FROM parsed_messages WHERE sent_at IS NOT NULL GROUP BY 1
"""

COUNT_BY_WEEKDAY = f"""
SELECT CAST(dayofweek({_UTC}) + 1 AS INT) AS day_of_week, CAST(count(*) AS BIGINT) AS n
FROM parsed_messages WHERE sent_at IS NOT NULL GROUP BY 1
"""

COUNT_BY_HOUR = f"""
SELECT CAST(hour({_UTC}) AS INT) AS hour, CAST(count(*) AS BIGINT) AS n
FROM parsed_messages WHERE sent_at IS NOT NULL GROUP BY 1
"""

COUNT_BY_HOUR_LOCAL = """
SELECT CAST(hour(timezone('America/Los_Angeles', sent_at)) AS INT) AS hour,
       CAST(count(*) AS BIGINT) AS n
FROM parsed_messages WHERE sent_at IS NOT NULL GROUP BY 1
"""

WEEKDAY_HOUR_GRID = f"""
SELECT CAST(dayofweek({_UTC}) + 1 AS INT) AS day_of_week, CAST(hour({_UTC}) AS INT) AS hour,
       CAST(count(*) AS BIGINT) AS n
FROM parsed_messages WHERE sent_at IS NOT NULL GROUP BY 1, 2
"""

COUNT_BY_PERIOD = f"""
WITH d AS (
  SELECT CAST(year({_UTC}) AS INT) AS y, CAST(month({_UTC}) AS INT) AS m,
         CAST(day({_UTC}) AS INT) AS dd, CAST(dayofweek({_UTC}) + 1 AS INT) AS w,
         CAST(hour({_UTC}) AS INT) AS h
  FROM parsed_messages WHERE sent_at IS NOT NULL)
SELECT 'YEAR' AS grain, y AS year, NULL::INT AS month, NULL::INT AS day, NULL::INT AS day_of_week,
       NULL::INT AS hour, CAST(count(*) AS BIGINT) AS n FROM d GROUP BY y
UNION ALL
SELECT 'MONTH', y, m, NULL, NULL, NULL, count(*) FROM d GROUP BY y, m
UNION ALL
SELECT 'DAY', y, m, dd, NULL, NULL, count(*) FROM d GROUP BY y, m, dd
UNION ALL
SELECT 'DAY_OF_WEEK', NULL, NULL, NULL, w, NULL, count(*) FROM d GROUP BY w
UNION ALL
SELECT 'HOUR', NULL, NULL, NULL, NULL, h, count(*) FROM d GROUP BY h
"""

COUNT_SENT = """
SELECT sender, CAST(count(*) AS BIGINT) AS n
FROM parsed_messages WHERE sender IS NOT NULL GROUP BY 1
"""

COUNT_RECEIVED = """
SELECT recipient, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest(recipients) AS recipient FROM parsed_messages) GROUP BY 1
"""

COUNT_SENT_BY_PERIOD = f"""
WITH d AS (
  SELECT sender, CAST(year({_UTC}) AS INT) AS y, CAST(month({_UTC}) AS INT) AS m
  FROM parsed_messages WHERE sender IS NOT NULL AND sent_at IS NOT NULL)
SELECT 'YEAR' AS grain, sender, y AS year, NULL::INT AS month, CAST(count(*) AS BIGINT) AS n
FROM d GROUP BY sender, y
UNION ALL
SELECT 'MONTH', sender, y, m, count(*) FROM d GROUP BY sender, y, m
"""

COUNT_RECEIVED_BY_PERIOD = f"""
WITH d AS (
  SELECT unnest(recipients) AS recipient, CAST(year({_UTC}) AS INT) AS y,
         CAST(month({_UTC}) AS INT) AS m
  FROM parsed_messages WHERE sent_at IS NOT NULL)
SELECT 'YEAR' AS grain, recipient, y AS year, NULL::INT AS month, CAST(count(*) AS BIGINT) AS n
FROM d GROUP BY recipient, y
UNION ALL
SELECT 'MONTH', recipient, y, m, count(*) FROM d GROUP BY recipient, y, m
"""

COUNT_BY_SIZE = """
SELECT CAST(floor(size_bytes / 20480) * 20 AS BIGINT) AS size_kb, CAST(count(*) AS BIGINT) AS n
FROM parsed_messages WHERE sender IS NOT NULL GROUP BY 1
"""

COUNT_BY_THREAD = f"""
SELECT thread, CAST(count(*) AS BIGINT) AS n
FROM (SELECT {_THREAD} AS thread FROM parsed_messages) WHERE thread <> '' GROUP BY 1
"""

COUNT_BY_THREAD_SENDER = f"""
SELECT thread, sender, CAST(count(*) AS BIGINT) AS n
FROM (SELECT {_THREAD} AS thread, sender FROM parsed_messages)
WHERE thread <> '' AND sender IS NOT NULL GROUP BY 1, 2
"""

THREAD_ACTIVITY = f"""
WITH t AS (SELECT {_THREAD} AS thread, sender FROM parsed_messages)
SELECT 'THREAD' AS grain, thread, NULL::VARCHAR AS sender, CAST(count(*) AS BIGINT) AS n
FROM t WHERE thread <> '' GROUP BY thread
UNION ALL
SELECT 'THREAD_SENDER', thread, sender, count(*)
FROM t WHERE thread <> '' AND sender IS NOT NULL GROUP BY thread, sender
"""

COUNT_BY_MAILBOX = """
SELECT person, folder, CAST(count(*) AS BIGINT) AS n, CAST(sum(size_bytes) AS BIGINT) AS total_bytes
FROM parsed_messages GROUP BY 1, 2
"""

COUNT_PAIRS = """
SELECT sender, recipient, CAST(count(*) AS BIGINT) AS n
FROM (SELECT sender, unnest(recipients) AS recipient FROM parsed_messages WHERE sender IS NOT NULL)
GROUP BY 1, 2
"""

ADDRESS_ACTIVITY = f"""
WITH s AS (SELECT {_BARE} AS address, count(*) AS sent
           FROM parsed_messages WHERE sender IS NOT NULL GROUP BY 1),
     r AS (SELECT recipient AS address, count(*) AS received
           FROM (SELECT unnest(recipients) AS recipient FROM parsed_messages) GROUP BY 1)
SELECT coalesce(s.address, r.address) AS address,
       CAST(coalesce(sent, 0) AS BIGINT) AS sent, CAST(coalesce(received, 0) AS BIGINT) AS received
FROM s FULL OUTER JOIN r ON s.address = r.address
"""

THREAD_BY_MONTH = f"""
SELECT thread, year, month, CAST(count(*) AS BIGINT) AS n
FROM (SELECT {_THREAD} AS thread, CAST(year({_UTC}) AS INT) AS year,
             CAST(month({_UTC}) AS INT) AS month
      FROM parsed_messages WHERE sent_at IS NOT NULL)
WHERE thread <> '' GROUP BY 1, 2, 3
"""

COUNT_BY_RECIPIENT_COUNT = """
SELECT CAST(coalesce(len(recipients), 0) AS INT) AS recipient_count, CAST(count(*) AS BIGINT) AS n
FROM parsed_messages GROUP BY 1
"""

THREAD_SUMMARY = f"""
SELECT thread, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT sender) AS BIGINT) AS senders,
       CAST(sum(size_bytes) AS BIGINT) AS total_bytes, min(sent_at) AS first_sent,
       max(sent_at) AS last_sent
FROM (SELECT {_THREAD} AS thread, sender, size_bytes, sent_at FROM parsed_messages)
WHERE thread <> '' GROUP BY 1
"""

SENDER_SPAN = f"""
SELECT sender, CAST(count(*) AS BIGINT) AS n, min(sent_at) AS first_sent, max(sent_at) AS last_sent,
       CAST(count(DISTINCT CAST({_UTC} AS DATE)) AS BIGINT) AS active_days
FROM parsed_messages WHERE sender IS NOT NULL GROUP BY 1
"""

DUPLICATE_COPIES = """
SELECT message_id, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT id) AS BIGINT) AS distinct_ids,
       CAST(count(DISTINCT [person, folder]) AS BIGINT) AS folders
FROM parsed_messages WHERE message_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

EXPLODE_RECIPIENTS = """
SELECT id, sender, sent_at, unnest(recipients) AS recipient FROM parsed_messages
"""

WITH_CALENDAR = f"""
SELECT id, sent_at, CAST(year({_UTC}) AS INT) AS year, CAST(month({_UTC}) AS INT) AS month,
       CAST(day({_UTC}) AS INT) AS day, CAST({_UTC} AS DATE) AS date,
       CAST(dayofweek({_UTC}) + 1 AS INT) AS day_of_week, CAST(hour({_UTC}) AS INT) AS hour
FROM parsed_messages
"""

WITH_THREAD = f"""
SELECT id, subject, {_THREAD} AS thread FROM parsed_messages
"""

WITH_SIZE_BUCKET = """
SELECT id, size_bytes, CAST(floor(size_bytes / 20480) * 20 AS BIGINT) AS size_kb FROM parsed_messages
"""


def _top(counts_sql: str, name: str, k: int = 50) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, {name}) AS INT) AS position,
       {name} AS name, CAST(n AS BIGINT) AS value
FROM ({counts_sql}) ORDER BY n DESC, {name} LIMIT {k}
"""


TOP_SENDERS = _top(COUNT_SENT, "sender")
TOP_RECIPIENTS = _top(COUNT_RECEIVED, "recipient")
TOP_THREADS = _top(COUNT_BY_THREAD, "thread")

SIZE_REPORT = f"""
SELECT CAST(row_number() OVER (ORDER BY size_kb) AS INT) AS position,
       CAST(size_kb AS VARCHAR) AS label, n AS value
FROM ({COUNT_BY_SIZE}) WHERE size_kb >= 20
"""

WEEKDAY_REPORT = f"""
SELECT CAST(row_number() OVER (ORDER BY day_of_week) AS INT) AS position,
       ['Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday'][day_of_week]
         AS label, n AS value
FROM ({COUNT_BY_WEEKDAY})
"""

HOUR_REPORT = f"""
SELECT CAST(row_number() OVER (ORDER BY hour) AS INT) AS position, CAST(hour AS VARCHAR) AS label,
       n AS value
FROM ({COUNT_BY_HOUR})
"""

MONTH_REPORT = f"""
SELECT CAST(row_number() OVER (ORDER BY month) AS INT) AS position,
       ['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'][month]
         AS label, n AS value
FROM ({COUNT_BY_MONTH}) WHERE year = 2001
"""

YEAR_REPORT = f"""
SELECT CAST(row_number() OVER (ORDER BY year) AS INT) AS position, CAST(year AS VARCHAR) AS label,
       n AS value
FROM ({COUNT_BY_YEAR}) WHERE year BETWEEN 1997 AND 2002
"""

LARGEST_MESSAGES = """
SELECT CAST(row_number() OVER (ORDER BY size_bytes DESC, message_id ASC NULLS LAST, id) AS INT)
         AS position, size_bytes, message_id, sender, id
FROM parsed_messages ORDER BY size_bytes DESC, message_id ASC NULLS LAST, id LIMIT 50
"""

BUSIEST_DAYS = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, date) AS INT) AS position, date, n
FROM ({COUNT_BY_DATE}) ORDER BY n DESC, date LIMIT 10
"""

CHART_EXPORTS = f"""
SELECT 'msg-sent' AS chart, position, name AS label, value FROM ({TOP_SENDERS})
UNION ALL SELECT 'msg-received', position, name, value FROM ({TOP_RECIPIENTS})
UNION ALL SELECT 'msg-thread-length', position, name, value FROM ({TOP_THREADS})
UNION ALL SELECT 'msg-by-size', position, label, value FROM ({SIZE_REPORT})
UNION ALL SELECT 'msg-by-day-week', position, label, value FROM ({WEEKDAY_REPORT})
UNION ALL SELECT 'msg-by-hour-day', position, label, value FROM ({HOUR_REPORT})
UNION ALL SELECT 'msg-by-month-2001', position, label, value FROM ({MONTH_REPORT})
UNION ALL SELECT 'msg-by-year', position, label, value FROM ({YEAR_REPORT})
"""

HOURLY_VOLUME = f"""
SELECT timezone('UTC', date_trunc('hour', {_UTC})) AS window_start, CAST(count(*) AS BIGINT) AS n
FROM parsed_messages WHERE sent_at IS NOT NULL GROUP BY 1
"""

DISTINCT_ROWS = """
SELECT DISTINCT id, person, folder, message_id, sender, recipients, subject, sent_at, size_bytes
FROM parsed_messages
"""

FOLDER_SENDER_MIX = f"""
WITH sent AS (
    SELECT person, lower({_BARE}) AS address, count(*) AS n
    FROM parsed_messages
    WHERE sender IS NOT NULL
      AND regexp_matches(regexp_replace(lower(folder), '^[_.]+', ''), '^sent([_ ]?(mail|items))?$')
    GROUP BY 1, 2),
owners AS (
    SELECT person, address AS owner
    FROM (SELECT *, row_number() OVER (PARTITION BY person ORDER BY n DESC, address) AS rk FROM sent)
    WHERE rk = 1)
SELECT m.person, m.folder, o.owner, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE lower({_BARE}) = o.owner) AS BIGINT) AS from_owner,
       CASE WHEN o.owner IS NULL THEN NULL
            ELSE CAST(count(*) FILTER (WHERE lower({_BARE}) = o.owner) AS DOUBLE) / count(*) END
           AS owner_share
FROM parsed_messages m LEFT JOIN owners o ON m.person = o.person
GROUP BY 1, 2, 3
"""

ADDRESS_BOOK = r"""
WITH texts AS (
  SELECT sender AS text, sent_at, true AS sent FROM parsed_messages
  UNION ALL SELECT unnest(recipients), sent_at, false FROM parsed_messages),
parts AS (
  SELECT *, regexp_extract(text, '<(.*)>', 1, 's') AS inner_part, regexp_matches(text, '<.*>', 's') AS angled FROM texts
  WHERE text IS NOT NULL),
entries AS (
  SELECT lower(regexp_replace(CASE WHEN angled THEN inner_part ELSE text END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS address,
    CASE WHEN sent AND angled THEN regexp_replace(regexp_replace(
      substr(text, 1, strpos(text, '<') - 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^"(.*)"$', '\1', 's') END AS name, text, sent_at
  FROM parts),
named AS (
  SELECT address, name, row_number() OVER (PARTITION BY address ORDER BY count(*) DESC, name) AS place
  FROM entries WHERE name <> '' GROUP BY address, name)
SELECT e.address, any_value(n.name) AS name, count(DISTINCT e.text) AS spellings, min(sent_at) AS first_seen, max(sent_at) AS last_seen
FROM entries e LEFT JOIN named n ON n.address = e.address AND n.place = 1
WHERE e.address <> '' GROUP BY e.address
"""

UNUSUAL_WEEKS = """
WITH weeks AS (
  SELECT CASE WHEN regexp_matches(sender, '<.*>') THEN regexp_extract(sender, '<(.*)>', 1) ELSE sender END AS address,
    date_trunc('week', CAST(sent_at AT TIME ZONE 'UTC' AS DATE))::DATE AS week, count(*) AS n
  FROM parsed_messages WHERE sender IS NOT NULL AND sent_at IS NOT NULL GROUP BY 1, 2),
sums AS (
  SELECT a.address, a.week, a.n, coalesce(sum(b.n), 0) AS total, coalesce(sum(b.n * b.n), 0) AS squares
  FROM weeks a LEFT JOIN weeks b ON b.address = a.address AND b.week < a.week AND b.week >= a.week - 140 GROUP BY ALL)
SELECT address, week, n, total / 20 AS usual, sqrt(squares / 20 - (total / 20) ** 2) AS spread,
  (n - total / 20) / greatest(sqrt(squares / 20 - (total / 20) ** 2), 1) AS score FROM sums
"""
