-- Every REFUNDED event of current Silver.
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
SELECT id AS transaction_id, store AS store_id, currency, CAST(raw_amount AS DECIMAL(18,4)) AS raw_amount, d AS event_time
FROM ev WHERE s = 'REFUNDED'
