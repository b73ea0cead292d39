-- Word tallies by line and by whole file; words are pieces between runs of spaces.
WITH l AS (SELECT unnest(CASE WHEN content = '' THEN []::VARCHAR[] ELSE string_split_regex(regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') END) AS line FROM prose_files),
w AS (
  SELECT 'line' AS mode, unnest(string_split_regex(line, ' +')) AS word FROM l
  UNION ALL
  SELECT 'file' AS mode, unnest(string_split_regex(content, ' +')) AS word FROM prose_files)
SELECT mode, word, count(*) AS tally FROM w WHERE word <> '' GROUP BY mode, word
