-- The sender of most broadcasts, ties to the smallest name.
WITH m AS (SELECT DISTINCT * FROM mail_records)
SELECT sender AS name, count(*) AS n FROM m WHERE len(recipients) > 1
GROUP BY 1 ORDER BY n DESC, name LIMIT 1
