-- Whole days from first COMPLETED to first REFUNDED, per currency.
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
    SELECT id, currency, min(d) FILTER (WHERE s = 'COMPLETED') AS c, min(d) FILTER (WHERE s = 'REFUNDED') AS r
    FROM ev GROUP BY id, currency
)
SELECT currency, CAST(floor(date_diff('microsecond', c, r) / 86400000000.0) AS INTEGER) AS lag_days, count(*) AS transactions
FROM m WHERE c IS NOT NULL AND r IS NOT NULL GROUP BY 1, 2
