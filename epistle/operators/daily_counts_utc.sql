-- Messages received per person and UTC day of the send time.
WITH m AS (SELECT DISTINCT * FROM mail_records)
SELECT name, day, count(*) AS n
FROM (SELECT unnest(recipients) AS name, strftime(make_timestamp(date * 1000), '%Y-%m-%d') AS day FROM m)
GROUP BY name, day
