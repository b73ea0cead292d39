-- Per thread key: messages, participants and date span.
WITH m AS (SELECT DISTINCT * FROM mail_records), t AS (SELECT *, regexp_replace(subject, '^(?i:re:\s*)+', '') AS thread FROM m),
s AS (SELECT thread, count(*) AS messages, min(date) AS first_date, max(date) AS last_date FROM t GROUP BY thread),
p AS (SELECT thread, count(DISTINCT a) AS participants FROM (
        SELECT thread, sender AS a FROM t UNION ALL SELECT thread, unnest(recipients) AS a FROM t) GROUP BY thread)
SELECT s.thread, messages, participants, first_date, last_date FROM s JOIN p USING (thread)
