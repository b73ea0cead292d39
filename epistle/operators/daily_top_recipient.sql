-- Per day, the person who received most messages, ties to the smallest name.
WITH m AS (SELECT DISTINCT * FROM mail_records), c AS (
  SELECT name, day, count(*) AS n FROM (SELECT unnest(recipients) AS name, day FROM m)
  WHERE day IS NOT NULL GROUP BY name, day)
SELECT day, name, n FROM c QUALIFY row_number() OVER (PARTITION BY day ORDER BY n DESC, name) = 1
