-- Messages per defect label, and defect-free messages under a null label.
WITH m AS (SELECT DISTINCT * FROM mail_records)
SELECT defect, count(*) AS messages FROM (SELECT filename, unnest(list_distinct(defects)) AS defect FROM m) GROUP BY defect
UNION ALL
SELECT NULL AS defect, count(*) AS messages FROM m WHERE len(defects) = 0 HAVING count(*) > 0
