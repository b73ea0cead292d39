-- Five quickest thread-scan replies.
WITH m AS (SELECT DISTINCT * FROM mail_records), e AS (SELECT filename, unnest(recipients) AS recipient, sender, date, subject, regexp_replace(subject, '^(?i:re:\s*)+', '') AS thread FROM m WHERE date IS NOT NULL), scan AS (
  SELECT *, lag(filename) OVER g AS p_file, lag(sender) OVER g AS p_sender, lag(date) OVER g AS p_date
  FROM e WINDOW g AS (PARTITION BY thread, least(sender, recipient), greatest(sender, recipient) ORDER BY date, filename)),
tr AS (
  SELECT p_file AS original_filename, filename AS reply_filename, p_sender AS original_sender, sender AS reply_sender,
         thread, date - p_date AS lag_ms
  FROM scan WHERE p_sender = recipient AND date - p_date > 0 AND date - p_date < 1200000)
SELECT row_number() OVER (ORDER BY lag_ms, original_filename, reply_filename)::INT AS rank,
       original_filename, reply_filename, lag_ms
FROM tr ORDER BY lag_ms, original_filename, reply_filename LIMIT 5
