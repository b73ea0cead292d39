WITH messages AS (
    SELECT DISTINCT ON (filename) filename, sender, recipients FROM mail_records
),
entries AS (
    SELECT filename, sender AS entry, true AS sent FROM messages WHERE sender <> '(no from)'
    UNION ALL
    SELECT filename, unnest(recipients), false FROM messages
),
parts AS (
    SELECT filename, sent, entry,
        regexp_matches(entry, '(?s)^.*<[^<>]*>[^<]*$') AS bracketed,
        lower(trim(CASE WHEN bracketed THEN regexp_extract(entry, '(?s)^.*<([^<>]*)>[^<]*$', 1) ELSE entry END, e' \t')) AS address,
        nullif(trim(CASE WHEN bracketed THEN regexp_extract(entry, '(?s)^(.*)<[^<>]*>[^<]*$', 1) END, e' \t"'), '') AS name
    FROM entries
),
name_counts AS (
    SELECT address, name, count(DISTINCT filename) AS n FROM parts WHERE name IS NOT NULL GROUP BY ALL
),
names AS (
    SELECT DISTINCT ON (address) address, name FROM name_counts ORDER BY address, n DESC, name
)
SELECT p.address, any_value(names.name) AS name, list_sort(list_distinct(list(entry))) AS forms,
    count(DISTINCT filename) FILTER (sent) AS sent,
    count(DISTINCT filename) FILTER (NOT sent) AS received
FROM parts p LEFT JOIN names USING (address)
GROUP BY p.address
