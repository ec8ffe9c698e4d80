"""Reference SQL for the jobs in :mod:`mailyard.plans.replies`."""

REPLY_LATENCY = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY sent_at NULLS LAST, msg_key) AS r
  FROM threaded_messages WHERE message_id IS NOT NULL),
known AS (SELECT * FROM ranked WHERE r = 1 AND sent_at IS NOT NULL),
cited AS (
  SELECT DISTINCT message_id AS reply, sent_at AS replied_at, unnest(
    regexp_extract_all(coalesce(in_reply_to, ''), '<[^>]*>') || coalesce(reference_ids, [])) AS id FROM known),
answers AS (
  SELECT k.message_id, min(epoch_us(c.replied_at) - epoch_us(k.sent_at)) / 1e6 AS wait
  FROM cited c JOIN known k ON c.id = k.message_id
  WHERE c.reply <> k.message_id AND c.replied_at >= k.sent_at GROUP BY 1)
SELECT k.sender, count(*) AS messages, count(wait) AS answered, avg(wait) AS mean_seconds, median(wait) AS median_seconds
FROM known k LEFT JOIN answers a ON a.message_id = k.message_id
WHERE k.sender IS NOT NULL GROUP BY 1
"""
