-- Messages with exactly one recipient.
WITH m AS (SELECT DISTINCT * FROM mail_records)
SELECT filename, sender, recipients[1] AS recipient, date FROM m WHERE len(recipients) = 1
