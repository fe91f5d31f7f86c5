-- Staged landing currencies outside CLP, PEN, ARS, with their row counts.
WITH staged AS (
    SELECT CASE WHEN json_valid(financials) THEN json_extract_string(financials, '$.currency') END AS currency
    FROM landing_sales_json
)
SELECT currency AS value, count(*) AS n FROM staged
WHERE currency IS NOT NULL AND currency NOT IN ('CLP', 'PEN', 'ARS')
GROUP BY 1
