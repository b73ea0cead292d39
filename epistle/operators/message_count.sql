-- Distinct message files.
SELECT count(DISTINCT filename) AS n FROM mail_records
