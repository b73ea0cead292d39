-- First hundred defect rows by filename and label.
WITH m AS (SELECT DISTINCT * FROM mail_records)
SELECT filename, defect FROM (SELECT filename, unnest(defects) AS defect FROM m)
ORDER BY filename, defect LIMIT 100
