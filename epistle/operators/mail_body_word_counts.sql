-- Word occurrences and files per word over the bodies of '.txt' files.
WITH b AS (
  SELECT path, CASE WHEN regexp_matches(content, '(^|\n)\r?\n')
                    THEN regexp_replace(content, '^(?s:.*?)(^|\n)\r?\n', '') ELSE '' END AS body
  FROM mail_files WHERE suffix(path, '.txt')),
w AS (SELECT path, unnest(regexp_extract_all(body, '[^ \t\n\x0B\f\r]+')) AS word FROM b)
SELECT word, count(*) AS tally, count(DISTINCT path) AS files FROM w GROUP BY word
