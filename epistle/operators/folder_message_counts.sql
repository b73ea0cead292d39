-- Files, '.txt' files and bytes per mailbox folder.
SELECT split_part(path, '/', 2) AS mailbox, split_part(path, '/', 3) AS folder, count(*) AS files,
       sum(suffix(path, '.txt')::BIGINT) AS txt_files, sum(length)::BIGINT AS bytes
FROM mail_files GROUP BY 1, 2
