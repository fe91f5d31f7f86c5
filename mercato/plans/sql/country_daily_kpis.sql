-- Gold measures over all stores, per sale date and currency.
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
), g AS (
    SELECT CAST(l.created_at AS DATE) AS sale_date, l.currency,
           count(*) AS n,
           sum(CASE WHEN r.rate_to_usd <> 0 THEN CAST(l.raw_amount * 10000 AS HUGEINT) END) AS su,
           count(CASE WHEN r.rate_to_usd <> 0 THEN l.raw_amount END) AS cu,
           max(CAST(r.rate_to_usd * 1000000 AS HUGEINT)) AS ru,
           sum(CAST(l.conversion_time_hours * 100 AS HUGEINT)) AS sh,
           count(l.conversion_time_hours) AS ch,
           count(*) FILTER (WHERE l.is_refunded) AS nr
    FROM life l LEFT JOIN fx_rates r ON l.currency = r.currency
    GROUP BY 1, 2
)
SELECT sale_date, currency,
       CAST(n AS BIGINT) AS total_transactions,
       CAST(CASE WHEN ru > 0 AND su IS NOT NULL THEN sign(su) * ((2 * abs(su) * 10000 + ru) // (2 * ru)) * 0.01 END AS DECIMAL(28,2)) AS total_sales_usd,
       CAST(CASE WHEN ch > 0 THEN sign(sh) * ((2 * abs(sh) + ch) // (2 * ch)) * 0.01 END AS DECIMAL(12,2)) AS avg_conversion_time,
       CAST(((2 * nr * 10000 + n) // (2 * n)) * 0.01 AS DECIMAL(5,2)) AS refund_rate,
       CAST(CASE WHEN ru > 0 AND cu > 0 THEN sign(su) * ((2 * abs(su) * 10000 + ru * cu) // (2 * ru * cu)) * 0.01 END AS DECIMAL(28,2)) AS ticket_promedio_usd
FROM g
