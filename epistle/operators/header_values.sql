-- Every 'Name:value' line of each message's unfolded header block, numbered from 1.
WITH f AS (SELECT path AS filename, content FROM mail_files WHERE suffix(path, '.txt')),
b AS (
  SELECT filename,
         CASE WHEN regexp_matches(content, '^\r?\n') THEN ''
              WHEN regexp_matches(content, '\n\r?\n') THEN regexp_extract(content, '^((?s:.*?))\n\r?\n', 1)
              ELSE content END AS block
  FROM f),
u AS (SELECT filename, string_split(regexp_replace(block, '\r?\n([ \t])', '\1', 'g'), chr(10)) AS lines FROM b),
l AS (SELECT filename, unnest(lines) AS line, generate_subscripts(lines, 1) AS idx FROM u),
h AS (SELECT filename, idx, line FROM l WHERE regexp_matches(line, '^[^: \t\r\n]+:'))
SELECT filename, (row_number() OVER (PARTITION BY filename ORDER BY idx))::INT AS position,
       lower(regexp_extract(line, '^([^:]*):', 1)) AS name,
       regexp_extract(line, '^[^:]*:[ \t]*((?s:.*?))\r?$', 1) AS value
FROM h
