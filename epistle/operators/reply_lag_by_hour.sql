-- Thread-scan reply lags per UTC ISO weekday and hour of the original: count, lower median, 90th percentile.
WITH m AS (SELECT DISTINCT * FROM mail_records),
e AS (SELECT filename, unnest(recipients) AS recipient, sender, date, regexp_replace(subject, '^(?i:re:\s*)+', '') AS thread FROM m WHERE date IS NOT NULL),
scan AS (
  SELECT *, lag(sender) OVER g AS p_sender, lag(date) OVER g AS p_date
  FROM e WINDOW g AS (PARTITION BY thread, least(sender, recipient), greatest(sender, recipient) ORDER BY date, filename)),
tr AS (SELECT p_date, date - p_date AS lag_ms FROM scan WHERE p_sender = recipient AND date - p_date > 0 AND date - p_date < 1200000),
h AS (SELECT isodow(make_timestamp(p_date * 1000))::INT AS weekday, hour(make_timestamp(p_date * 1000))::INT AS hour, lag_ms FROM tr)
SELECT weekday, hour, count(*) AS replies,
       list_sort(list(lag_ms))[(count(*) + 1) // 2] AS median_lag_ms,
       list_sort(list(lag_ms))[(9 * count(*) + 9) // 10] AS p90_lag_ms
FROM h GROUP BY weekday, hour
