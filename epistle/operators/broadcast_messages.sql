-- Messages with two or more recipients.
WITH m AS (SELECT DISTINCT * FROM mail_records)
SELECT filename, sender, len(recipients)::BIGINT AS reach, date FROM m WHERE len(recipients) > 1
