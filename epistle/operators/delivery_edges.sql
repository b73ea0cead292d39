-- One row per message and recipient, with the subject's thread key.
WITH m AS (SELECT DISTINCT * FROM mail_records), e AS (SELECT filename, unnest(recipients) AS recipient, sender, date, day, subject, regexp_replace(subject, '^(?i:re:\s*)+', '') AS thread FROM m)
SELECT filename, recipient, sender, date, day, subject, thread FROM e
