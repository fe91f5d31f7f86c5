-- First PENDING time per current transaction and hours from first CREATED.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, processed_at DESC) AS rn
    FROM silver_landing
), cur AS (
    SELECT * FROM ranked WHERE rn = 1
), ev AS (
    SELECT id, store, currency, raw_amount, generate_subscripts(history_status, 1) AS pos,
           unnest(history_status) AS s, timezone('UTC', unnest(history_date)) AS d
    FROM cur
), m AS (
    SELECT id, min(d) FILTER (WHERE s = 'PENDING') AS first_at, min(d) FILTER (WHERE s = 'CREATED') AS created_at
    FROM ev GROUP BY id
), t AS (
    SELECT id, first_at, created_at, CAST(date_diff('microsecond', created_at, first_at) AS HUGEINT) AS us
    FROM m WHERE first_at IS NOT NULL
)
SELECT id AS transaction_id, first_at, created_at,
       CAST(sign(us) * ((2 * abs(us) + 36000000) // 72000000) * 0.01 AS DECIMAL(12,2)) AS hours_from_created
FROM t
