-- Two most frequent words per mode.
WITH l AS (SELECT unnest(CASE WHEN content = '' THEN []::VARCHAR[] ELSE string_split_regex(regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') END) AS line FROM prose_files),
w AS (
  SELECT 'line' AS mode, unnest(string_split_regex(line, ' +')) AS word FROM l
  UNION ALL
  SELECT 'file' AS mode, unnest(string_split_regex(content, ' +')) AS word FROM prose_files),
c AS (SELECT mode, word, count(*) AS tally FROM w WHERE word <> '' GROUP BY mode, word)
SELECT mode, rank, word, tally FROM (
  SELECT mode, row_number() OVER (PARTITION BY mode ORDER BY tally DESC, word)::INT AS rank, word, tally FROM c)
WHERE rank <= 2
