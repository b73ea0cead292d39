-- Per message: thread key, distinct subject words in order of first appearance, titled flag.
WITH m AS (SELECT DISTINCT * FROM mail_records), w AS (SELECT filename, subject, regexp_extract_all(subject, '\S+') AS ws FROM m)
SELECT filename, regexp_replace(subject, '^(?i:re:\s*)+', '') AS thread,
       list_filter(ws, lambda x, i: list_position(ws, x) = i) AS words, len(ws) > 0 AS titled
FROM w
