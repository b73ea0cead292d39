-- Per recipient and day: messages received and those the recipient never answered under the thread scan.
WITH m AS (SELECT DISTINCT * FROM mail_records),
e AS (SELECT filename, unnest(recipients) AS recipient, sender, date, regexp_replace(subject, '^(?i:re:\s*)+', '') AS thread FROM m WHERE date IS NOT NULL),
scan AS (
  SELECT *, lag(filename) OVER g AS p_file, lag(sender) OVER g AS p_sender, lag(date) OVER g AS p_date
  FROM e WINDOW g AS (PARTITION BY thread, least(sender, recipient), greatest(sender, recipient) ORDER BY date, filename)),
tr AS (SELECT DISTINCT p_file AS filename, sender AS name FROM scan
       WHERE p_sender = recipient AND date - p_date > 0 AND date - p_date < 1200000),
r AS (SELECT filename, unnest(recipients) AS name, day FROM m)
SELECT r.name, r.day, count(*) AS received, sum(CASE WHEN tr.filename IS NULL THEN 1 ELSE 0 END)::BIGINT AS unanswered
FROM r LEFT JOIN tr ON r.filename = tr.filename AND r.name = tr.name
GROUP BY r.name, r.day
