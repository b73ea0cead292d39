-- Per address: sent, received, direct, broadcasts, first and last date.
WITH m AS (SELECT DISTINCT * FROM mail_records), facts AS (
  SELECT sender AS address, 1 AS sent, 0 AS received, 0 AS direct, (len(recipients) > 1)::INT AS broadcasts, date FROM m
  UNION ALL
  SELECT unnest(recipients) AS address, 0, 1, (len(recipients) = 1)::INT, 0, date FROM m)
SELECT address, sum(sent)::BIGINT AS sent, sum(received)::BIGINT AS received, sum(direct)::BIGINT AS direct,
       sum(broadcasts)::BIGINT AS broadcasts, min(date) AS first_date, max(date) AS last_date
FROM facts GROUP BY address
