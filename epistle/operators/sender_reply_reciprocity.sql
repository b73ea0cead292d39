-- Per pair of different people: thread-scan replies each way and mean lag each way.
WITH m AS (SELECT DISTINCT * FROM mail_records),
e AS (SELECT filename, unnest(recipients) AS recipient, sender, date, regexp_replace(subject, '^(?i:re:\s*)+', '') AS thread FROM m WHERE date IS NOT NULL),
scan AS (
  SELECT *, lag(sender) OVER g AS p_sender, lag(date) OVER g AS p_date
  FROM e WINDOW g AS (PARTITION BY thread, least(sender, recipient), greatest(sender, recipient) ORDER BY date, filename)),
tr AS (SELECT p_sender AS original_sender, sender AS reply_sender, date - p_date AS lag_ms FROM scan
       WHERE p_sender = recipient AND date - p_date > 0 AND date - p_date < 1200000 AND sender <> p_sender)
SELECT least(reply_sender, original_sender) AS person_a, greatest(reply_sender, original_sender) AS person_b,
       sum((reply_sender < original_sender)::BIGINT) AS a_replies,
       sum((reply_sender > original_sender)::BIGINT) AS b_replies,
       avg(lag_ms) FILTER (WHERE reply_sender < original_sender) AS a_mean_lag_ms,
       avg(lag_ms) FILTER (WHERE reply_sender > original_sender) AS b_mean_lag_ms
FROM tr GROUP BY 1, 2
