-- Copies of one message under several filenames collapsed to one row.
WITH m AS (SELECT DISTINCT * FROM mail_records)
SELECT min(filename) AS filename, list_sort(list(DISTINCT filename)) AS filenames, sender, date, subject
FROM m GROUP BY sender, date, subject, list_sort(list_distinct(recipients))
