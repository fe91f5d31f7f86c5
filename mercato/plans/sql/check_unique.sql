-- Transaction ids occurring in more than one landed record.
SELECT id AS value, count(*) AS n FROM silver_landing WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
