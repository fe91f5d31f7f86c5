-- Count and exact local revenue per store and currency over current Silver.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, processed_at DESC) AS rn
    FROM silver_landing
), cur AS (
    SELECT * FROM ranked WHERE rn = 1
), ev AS (
    SELECT id, store, currency, raw_amount, generate_subscripts(history_status, 1) AS pos,
           unnest(history_status) AS s, timezone('UTC', unnest(history_date)) AS d
    FROM cur
)
SELECT store AS store_id, currency, count(*) AS total_transactions,
       CAST(sum(CAST(raw_amount AS DECIMAL(18,4))) AS DECIMAL(28,4)) AS total_revenue
FROM cur GROUP BY 1, 2
