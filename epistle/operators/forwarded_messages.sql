WITH messages AS (
    SELECT DISTINCT ON (filename) filename, sender, recipients, date,
        regexp_extract(subject, '^((?i:re|fw|fwd):[\t\n\v\f\r ]*)*') AS prefixes,
        subject[length(prefixes) + 1:] AS title
    FROM mail_records WHERE date IS NOT NULL
),
forwards AS (
    SELECT * FROM messages WHERE regexp_matches(prefixes, '(?i)fwd?:')
),
received AS (
    SELECT filename, title, date, sender, recipients, unnest(recipients) AS person FROM messages
),
candidates AS (
    SELECT f.filename, max(struct_pack(date := r.date, filename := r.filename)) AS original
    FROM forwards f JOIN received r ON r.title = f.title AND r.person = f.sender AND r.date < f.date
    GROUP BY f.filename
)
SELECT f.filename, f.sender, o.filename AS original_filename, f.date - o.date AS lag_ms,
    CASE WHEN o.filename IS NOT NULL THEN len(list_filter(
        list_distinct(f.recipients), lambda x: x <> o.sender AND NOT list_contains(o.recipients, x)
    )) END AS new_recipients
FROM forwards f
LEFT JOIN candidates c ON c.filename = f.filename
LEFT JOIN messages o ON o.filename = c.original.filename
