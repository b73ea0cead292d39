-- Distinct To, Cc and Bcc entries of each '.txt' file in order of first appearance.
WITH f AS (SELECT path AS filename, content FROM mail_files WHERE suffix(path, '.txt')),
b AS (
  SELECT filename,
         CASE WHEN regexp_matches(content, '^\r?\n') THEN ''
              WHEN regexp_matches(content, '\n\r?\n') THEN regexp_extract(content, '^((?s:.*?))\n\r?\n', 1)
              ELSE content END AS block
  FROM f),
u AS (SELECT filename, string_split(regexp_replace(block, '\r?\n([ \t])', '\1', 'g'), chr(10)) AS lines FROM b),
l AS (SELECT filename, unnest(lines) AS line, generate_subscripts(lines, 1) AS idx FROM u),
h AS (SELECT filename, idx, line FROM l WHERE regexp_matches(line, '^[^: \t\r\n]+:')),
hv AS (SELECT filename, lower(regexp_extract(line, '^([^:]*):', 1)) AS name,
              regexp_extract(line, '^[^:]*:[ \t]*((?s:.*?))\r?$', 1) AS value, idx FROM h),
firsts AS (SELECT filename, name, value FROM hv WHERE name IN ('to', 'cc', 'bcc')
           QUALIFY row_number() OVER (PARTITION BY filename, name ORDER BY idx) = 1),
entries AS (
  SELECT f.filename,
         list_filter(
           list_transform(
             flatten([
               coalesce(regexp_extract_all(',' || t.value, ',((?:[^,"]|"[^"]*(?:"|$))*)', 1), []),
               coalesce(regexp_extract_all(',' || c.value, ',((?:[^,"]|"[^"]*(?:"|$))*)', 1), []),
               coalesce(regexp_extract_all(',' || bc.value, ',((?:[^,"]|"[^"]*(?:"|$))*)', 1), [])]),
             lambda x: trim(x, ' ' || chr(9))),
           lambda x: x <> '') AS es
  FROM f
  LEFT JOIN firsts t ON t.filename = f.filename AND t.name = 'to'
  LEFT JOIN firsts c ON c.filename = f.filename AND c.name = 'cc'
  LEFT JOIN firsts bc ON bc.filename = f.filename AND bc.name = 'bcc')
SELECT filename, list_filter(es, lambda x, i: list_position(es, x) = i) AS recipients FROM entries
