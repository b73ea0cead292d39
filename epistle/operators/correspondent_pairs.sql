-- Deliveries per ordered sender and recipient pair, with date span and mutuality.
WITH m AS (SELECT DISTINCT * FROM mail_records), p AS (
  SELECT sender, recipient, count(*) AS messages, min(date) AS first_date, max(date) AS last_date
  FROM (SELECT sender, unnest(recipients) AS recipient, date FROM m) GROUP BY sender, recipient)
SELECT a.sender, a.recipient, a.messages, a.first_date, a.last_date,
       EXISTS (SELECT 1 FROM p b WHERE b.sender = a.recipient AND b.recipient = a.sender) AS mutual
FROM p a
