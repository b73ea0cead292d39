-- Messages with defects, their labels and number.
WITH m AS (SELECT DISTINCT * FROM mail_records)
SELECT filename, defects, len(defects)::BIGINT AS count FROM m WHERE len(defects) > 0
