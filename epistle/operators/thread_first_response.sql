WITH messages AS (
    SELECT DISTINCT ON (filename) filename, sender, recipients, date,
        regexp_replace(subject, '^((re|RE|Re|rE):[\t\n\v\f\r ]*)+', '') AS thread
    FROM mail_records
),
deliveries AS (
    SELECT filename, sender, thread, date, unnest(list_distinct(recipients)) AS recipient
    FROM messages WHERE date IS NOT NULL
),
ordered AS (
    SELECT thread, date, recipient,
        lag(sender) OVER w AS before_sender, lag(date) OVER w AS before_date
    FROM deliveries
    WINDOW w AS (
        PARTITION BY thread, least(sender, recipient), greatest(sender, recipient)
        ORDER BY date, filename, sender, recipient
    )
),
answers AS (
    SELECT thread, min(date) AS first_reply_date FROM ordered
    WHERE before_sender = recipient AND date > before_date AND date - before_date < 1200000
    GROUP BY thread
)
SELECT thread, min(date) AS first_date, any_value(first_reply_date) AS first_reply_date,
    any_value(first_reply_date) - min(date) AS lag_ms
FROM messages LEFT JOIN answers USING (thread)
GROUP BY thread
