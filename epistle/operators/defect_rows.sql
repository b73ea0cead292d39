-- One row per message and defect label.
WITH m AS (SELECT DISTINCT * FROM mail_records)
SELECT filename, unnest(defects) AS defect FROM m
