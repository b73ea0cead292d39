-- Messages received per person and stored day.
WITH m AS (SELECT DISTINCT * FROM mail_records)
SELECT name, day, count(*) AS n
FROM (SELECT unnest(recipients) AS name, day FROM m)
GROUP BY name, day ORDER BY name, day NULLS LAST
