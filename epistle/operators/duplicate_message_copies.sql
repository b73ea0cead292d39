-- Groups of '.txt' files with identical content.
SELECT min(path) AS first_path, count(*) AS copies, list_sort(list(path)) AS paths
FROM mail_files WHERE suffix(path, '.txt') GROUP BY content HAVING count(*) >= 2
