-- Five quickest word-subset replies.
WITH m AS (SELECT DISTINCT * FROM mail_records), d AS (SELECT filename, sender, recipients, date, regexp_extract_all(subject, '\S+') AS words FROM m WHERE date IS NOT NULL),
wr AS (
  SELECT o.filename AS original_filename, r.filename AS reply_filename, o.sender AS original_sender,
         r.sender AS reply_sender, r.date - o.date AS lag_ms
  FROM d o JOIN d r ON list_contains(r.recipients, o.sender) AND list_contains(o.recipients, r.sender)
   AND r.date - o.date > 0 AND r.date - o.date <= 1800000
  WHERE len(o.words) > 0 AND list_has_all(r.words, o.words)
  QUALIFY row_number() OVER (PARTITION BY r.filename ORDER BY o.date DESC, o.filename DESC) = 1)
SELECT row_number() OVER (ORDER BY lag_ms, original_filename, reply_filename)::INT AS rank,
       original_filename, reply_filename, lag_ms
FROM wr ORDER BY lag_ms, original_filename, reply_filename LIMIT 5
