-- Five quickest join-and-rank replies.
WITH m AS (SELECT DISTINCT * FROM mail_records), e AS (SELECT filename, unnest(recipients) AS recipient, sender, date, subject, regexp_replace(subject, '^(?i:re:\s*)+', '') AS thread FROM m WHERE date IS NOT NULL), rc AS (
  SELECT o.filename AS original_filename, r.filename AS reply_filename, o.sender AS original_sender,
         r.sender AS reply_sender, o.date AS original_date, o.subject AS original_subject, r.date - o.date AS lag_ms
  FROM e o JOIN e r ON o.thread = r.thread AND r.sender = o.recipient AND r.recipient = o.sender
  WHERE o.filename <> r.filename AND r.date - o.date > 0 AND r.date - o.date < 3600000),
fr AS (
  SELECT original_filename, reply_filename, original_sender, reply_sender, lag_ms FROM rc
  QUALIFY lag_ms = min(lag_ms) OVER (PARTITION BY original_date, original_subject, original_sender, reply_sender))
SELECT row_number() OVER (ORDER BY lag_ms, original_filename, reply_filename)::INT AS rank,
       original_filename, reply_filename, lag_ms
FROM fr ORDER BY lag_ms, original_filename, reply_filename LIMIT 5
