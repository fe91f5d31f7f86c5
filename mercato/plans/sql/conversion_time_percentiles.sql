-- Nearest-rank percentiles of conversion hours per currency and month.
WITH life AS (
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, processed_at DESC) AS rn
    FROM silver_landing
), cur AS (
    SELECT * FROM ranked WHERE rn = 1
), ev AS (
    SELECT id, unnest(history_status) AS s, timezone('UTC', unnest(history_date)) AS d FROM cur
), m AS (
    SELECT id,
           min(d) FILTER (WHERE s = 'CREATED') AS created_at,
           min(d) FILTER (WHERE s = 'COMPLETED') AS completed_at,
           bool_or(s = 'REFUNDED') AS refunded
    FROM ev GROUP BY id
), t AS (
    SELECT c.id AS transaction_id, c.store AS store_id, CAST(c.raw_amount AS DECIMAL(18,4)) AS raw_amount,
           c.currency, timezone('UTC', c.processed_at) AS processed_at, c.batch_id,
           m.created_at, m.completed_at, coalesce(m.refunded, false) AS is_refunded,
           CAST(date_diff('microsecond', m.created_at, m.completed_at) AS HUGEINT) AS us
    FROM cur c LEFT JOIN m ON c.id = m.id
)
SELECT transaction_id, store_id, raw_amount, currency, processed_at, batch_id, created_at, completed_at,
       CAST(sign(us) * ((2 * abs(us) + 36000000) // 72000000) * 0.01 AS DECIMAL(12,2)) AS conversion_time_hours,
       is_refunded
FROM t
), v AS (
    SELECT currency, CAST(date_trunc('month', created_at) AS DATE) AS month, conversion_time_hours AS h,
           row_number() OVER (PARTITION BY currency, date_trunc('month', created_at) ORDER BY conversion_time_hours) AS rk,
           count(*) OVER (PARTITION BY currency, date_trunc('month', created_at)) AS n
    FROM life WHERE conversion_time_hours IS NOT NULL
)
SELECT currency, month, any_value(n) AS n,
       min(h) FILTER (WHERE rk = (n * 50 + 99) // 100) AS p50,
       min(h) FILTER (WHERE rk = (n * 90 + 99) // 100) AS p90,
       min(h) FILTER (WHERE rk = (n * 99 + 99) // 100) AS p99,
       max(h) AS max_hours
FROM v GROUP BY 1, 2
