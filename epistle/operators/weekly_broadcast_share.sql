-- Per ISO week (Monday, UTC) of dated messages: messages, broadcasts, share, and the top broadcaster.
WITH m AS (SELECT DISTINCT * FROM mail_records),
w AS (SELECT strftime(date_trunc('week', make_timestamp(date * 1000)), '%Y-%m-%d') AS week, sender,
             len(recipients) > 1 AS broadcast FROM m WHERE date IS NOT NULL),
t AS (SELECT week, count(*) AS messages, sum(broadcast::BIGINT)::BIGINT AS broadcasts FROM w GROUP BY week),
s AS (SELECT week, sender, count(*) AS n FROM w WHERE broadcast GROUP BY week, sender),
b AS (SELECT week, sender, n FROM s QUALIFY row_number() OVER (PARTITION BY week ORDER BY n DESC, sender) = 1)
SELECT t.week, messages, broadcasts, broadcasts / messages AS share, b.sender AS top_broadcaster, b.n AS top_broadcasts
FROM t LEFT JOIN b USING (week)
