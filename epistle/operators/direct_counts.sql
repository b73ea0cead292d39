-- Direct messages per sole recipient.
WITH m AS (SELECT DISTINCT * FROM mail_records)
SELECT recipients[1] AS name, count(*) AS n FROM m WHERE len(recipients) = 1 GROUP BY 1
