-- Broadcast messages per sender.
WITH m AS (SELECT DISTINCT * FROM mail_records)
SELECT sender AS name, count(*) AS n FROM m WHERE len(recipients) > 1 GROUP BY 1
