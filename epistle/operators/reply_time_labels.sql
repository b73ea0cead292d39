-- Thread-scan pairs with the original's UTC send instant and the lag as ISO-8601 durations.
WITH m AS (SELECT DISTINCT * FROM mail_records), e AS (SELECT filename, unnest(recipients) AS recipient, sender, date, subject, regexp_replace(subject, '^(?i:re:\s*)+', '') AS thread FROM m WHERE date IS NOT NULL), scan AS (
  SELECT *, lag(filename) OVER g AS p_file, lag(sender) OVER g AS p_sender, lag(date) OVER g AS p_date
  FROM e WINDOW g AS (PARTITION BY thread, least(sender, recipient), greatest(sender, recipient) ORDER BY date, filename)),
tr AS (
  SELECT p_file AS original_filename, filename AS reply_filename, p_sender AS original_sender, sender AS reply_sender,
         thread, date - p_date AS lag_ms
  FROM scan WHERE p_sender = recipient AND date - p_date > 0 AND date - p_date < 1200000)
SELECT tr.original_filename, tr.reply_filename,
  strftime(make_timestamp(o.date * 1000), '%Y-%m-%dT%H:%M:%S')
    || CASE WHEN o.date % 1000 <> 0 THEN '.' || lpad(((o.date % 1000 + 1000) % 1000)::VARCHAR, 3, '0') ELSE '' END || 'Z' AS sent_at,
  'PT' || CASE WHEN lag_ms = 0 THEN '0S' ELSE
      CASE WHEN lag_ms // 3600000 <> 0 THEN (lag_ms // 3600000)::VARCHAR || 'H' ELSE '' END
   || CASE WHEN (lag_ms % 3600000) // 60000 <> 0 THEN ((lag_ms % 3600000) // 60000)::VARCHAR || 'M' ELSE '' END
   || CASE WHEN lag_ms % 60000 <> 0 THEN ((lag_ms % 60000) // 1000)::VARCHAR
        || CASE WHEN lag_ms % 1000 <> 0 THEN '.' || rtrim(lpad((lag_ms % 1000)::VARCHAR, 3, '0'), '0') ELSE '' END || 'S' ELSE '' END
  END AS lag_text
FROM tr JOIN m o ON o.filename = tr.original_filename
