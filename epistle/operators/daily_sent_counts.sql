-- Messages sent per sender and day.
WITH m AS (SELECT DISTINCT * FROM mail_records)
SELECT sender, day, count(*) AS n FROM m GROUP BY sender, day
