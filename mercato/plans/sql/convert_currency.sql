-- USD per current transaction: raw / rate, half away from zero to 6 places.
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
), j AS (
    SELECT l.transaction_id, l.currency, l.raw_amount, r.rate_to_usd,
           CAST(l.raw_amount * 10000 AS HUGEINT) AS a, CAST(r.rate_to_usd * 1000000 AS HUGEINT) AS b
    FROM life l LEFT JOIN fx_rates r ON l.currency = r.currency
)
SELECT transaction_id, currency, raw_amount, rate_to_usd,
       CAST(CASE WHEN b > 0 THEN sign(a) * ((2 * abs(a) * 100000000 + b) // (2 * b)) * 0.000001 END AS DECIMAL(24,6)) AS amount_usd
FROM j
