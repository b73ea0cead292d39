-- Per address: messages received, messages answered under the thread scan, and the share.
WITH m AS (SELECT DISTINCT * FROM mail_records),
e AS (SELECT filename, unnest(recipients) AS recipient, sender, date, regexp_replace(subject, '^(?i:re:\s*)+', '') AS thread FROM m WHERE date IS NOT NULL),
scan AS (
  SELECT *, lag(filename) OVER g AS p_file, lag(sender) OVER g AS p_sender, lag(date) OVER g AS p_date
  FROM e WINDOW g AS (PARTITION BY thread, least(sender, recipient), greatest(sender, recipient) ORDER BY date, filename)),
tr AS (SELECT p_file AS original_filename, sender AS reply_sender FROM scan
       WHERE p_sender = recipient AND date - p_date > 0 AND date - p_date < 1200000),
r AS (SELECT unnest(recipients) AS address, count(*) AS received FROM m GROUP BY 1),
a AS (SELECT reply_sender AS address, count(DISTINCT original_filename) AS answered FROM tr GROUP BY 1)
SELECT r.address, r.received, coalesce(a.answered, 0)::BIGINT AS answered, coalesce(a.answered, 0) / r.received AS rate
FROM r LEFT JOIN a USING (address)
