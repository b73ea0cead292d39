-- One row per line of each prose file.
SELECT path, (i)::INT AS line, lines[i] AS value
FROM (SELECT path, CASE WHEN content = '' THEN []::VARCHAR[] ELSE string_split_regex(regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') END AS lines FROM prose_files), LATERAL range(1, len(lines) + 1) AS t(i)
