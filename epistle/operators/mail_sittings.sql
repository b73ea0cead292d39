-- Stretches of mail between two people without a pause of more than an hour.
WITH m AS (SELECT DISTINCT * FROM mail_records), e AS (SELECT sender, unnest(recipients) AS recipient, date FROM m WHERE date IS NOT NULL),
p AS (SELECT least(sender, recipient) AS person_a, greatest(sender, recipient) AS person_b, date, sender < recipient AS up FROM e WHERE sender <> recipient),
s AS (SELECT *, coalesce(date - lag(date) OVER (PARTITION BY person_a, person_b ORDER BY date) > 3600000, true) AS apart FROM p),
n AS (SELECT *, sum(apart::int) OVER (PARTITION BY person_a, person_b ORDER BY date) AS sitting FROM s)
SELECT person_a, person_b, min(date) AS start_date, max(date) AS end_date, count(*) FILTER (up) AS from_a, count(*) FILTER (NOT up) AS from_b
FROM n GROUP BY person_a, person_b, sitting
