-- Per mailbox folder: messages, those whose content is also filed under another name, and the share.
WITH m AS (SELECT DISTINCT * FROM mail_records),
k AS (SELECT split_part(filename, '/', 2) AS mailbox, split_part(filename, '/', 3) AS folder,
             sender, date, subject, list_sort(list_distinct(recipients)) AS rs FROM m),
g AS (SELECT sender, date, subject, rs, count(*) AS n FROM k GROUP BY sender, date, subject, rs)
SELECT mailbox, folder, count(*) AS messages, sum((g.n > 1)::BIGINT)::BIGINT AS copies,
       sum((g.n > 1)::BIGINT) / count(*) AS share
FROM k JOIN g ON k.sender = g.sender AND k.date IS NOT DISTINCT FROM g.date AND k.subject = g.subject AND k.rs = g.rs
GROUP BY mailbox, folder
