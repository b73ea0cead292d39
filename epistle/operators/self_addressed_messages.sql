-- Messages whose recipients include the sender.
WITH m AS (SELECT DISTINCT * FROM mail_records)
SELECT filename, sender, len(recipients)::BIGINT AS recipients FROM m WHERE list_contains(recipients, sender)
