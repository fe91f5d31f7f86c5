-- The eighteen declared checks: failures per check over staging (every
-- landed record), lifecycle, Gold and the rates.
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
), gold AS (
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
    SELECT l.store_id, CAST(l.created_at AS DATE) AS sale_date, l.currency,
           count(*) AS n,
           sum(CASE WHEN r.rate_to_usd <> 0 THEN CAST(l.raw_amount * 10000 AS HUGEINT) END) AS su,
           count(CASE WHEN r.rate_to_usd <> 0 THEN l.raw_amount END) AS cu,
           max(CAST(r.rate_to_usd * 1000000 AS HUGEINT)) AS ru,
           sum(CAST(l.conversion_time_hours * 100 AS HUGEINT)) AS sh,
           count(l.conversion_time_hours) AS ch,
           count(*) FILTER (WHERE l.is_refunded) AS nr
    FROM life l LEFT JOIN fx_rates r ON l.currency = r.currency
    GROUP BY 1, 2, 3
)
SELECT store_id, sale_date, currency,
       CAST(n AS BIGINT) AS total_transactions,
       CAST(CASE WHEN ru > 0 AND su IS NOT NULL THEN sign(su) * ((2 * abs(su) * 10000 + ru) // (2 * ru)) * 0.01 END AS DECIMAL(28,2)) AS total_sales_usd,
       CAST(CASE WHEN ch > 0 THEN sign(sh) * ((2 * abs(sh) + ch) // (2 * ch)) * 0.01 END AS DECIMAL(12,2)) AS avg_conversion_time,
       CAST(((2 * nr * 10000 + n) // (2 * n)) * 0.01 AS DECIMAL(5,2)) AS refund_rate,
       CAST(CASE WHEN ru > 0 AND cu > 0 THEN sign(su) * ((2 * abs(su) * 10000 + ru * cu) // (2 * ru * cu)) * 0.01 END AS DECIMAL(28,2)) AS ticket_promedio_usd
FROM g
ORDER BY sale_date DESC NULLS FIRST, total_sales_usd DESC NULLS FIRST
), stg AS (
    SELECT id AS transaction_id, store AS store_id, CAST(raw_amount AS DECIMAL(18,4)) AS raw_amount, currency FROM silver_landing
), r AS (
    SELECT 'stg_sales' AS model, 'not_null' AS check_name, 'transaction_id' AS column_name, CAST((SELECT count(*) FILTER (WHERE transaction_id IS NULL) FROM stg) AS BIGINT) AS failures
    UNION ALL
    SELECT 'stg_sales' AS model, 'not_null' AS check_name, 'store_id' AS column_name, CAST((SELECT count(*) FILTER (WHERE store_id IS NULL) FROM stg) AS BIGINT) AS failures
    UNION ALL
    SELECT 'stg_sales' AS model, 'not_null' AS check_name, 'raw_amount' AS column_name, CAST((SELECT count(*) FILTER (WHERE raw_amount IS NULL) FROM stg) AS BIGINT) AS failures
    UNION ALL
    SELECT 'stg_sales' AS model, 'not_null' AS check_name, 'currency' AS column_name, CAST((SELECT count(*) FILTER (WHERE currency IS NULL) FROM stg) AS BIGINT) AS failures
    UNION ALL
    SELECT 'stg_sales' AS model, 'unique' AS check_name, 'transaction_id' AS column_name, CAST((SELECT count(*) FROM (SELECT transaction_id FROM stg WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures
    UNION ALL
    SELECT 'stg_sales' AS model, 'accepted_values' AS check_name, 'currency' AS column_name, CAST((SELECT count(DISTINCT currency) FILTER (WHERE currency NOT IN ('CLP', 'PEN', 'ARS')) FROM stg) AS BIGINT) AS failures
    UNION ALL
    SELECT 'int_sales_enriched' AS model, 'not_null' AS check_name, 'transaction_id' AS column_name, CAST((SELECT count(*) FILTER (WHERE transaction_id IS NULL) FROM life) AS BIGINT) AS failures
    UNION ALL
    SELECT 'int_sales_enriched' AS model, 'unique' AS check_name, 'transaction_id' AS column_name, CAST((SELECT count(*) FROM (SELECT transaction_id FROM life WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures
    UNION ALL
    SELECT 'int_sales_enriched' AS model, 'not_null' AS check_name, 'is_refunded' AS column_name, CAST((SELECT count(*) FILTER (WHERE is_refunded IS NULL) FROM life) AS BIGINT) AS failures
    UNION ALL
    SELECT 'int_sales_enriched' AS model, 'amount_usd_positive' AS check_name, 'amount_usd' AS column_name, CAST((SELECT count(*) FROM life l LEFT JOIN fx_rates r ON l.currency = r.currency WHERE r.rate_to_usd IS NULL OR r.rate_to_usd = 0 OR l.raw_amount IS NULL OR round(l.raw_amount / r.rate_to_usd, 10) <= 0) AS BIGINT) AS failures
    UNION ALL
    SELECT 'fct_sales' AS model, 'not_null' AS check_name, 'store_id' AS column_name, CAST((SELECT count(*) FILTER (WHERE store_id IS NULL) FROM gold) AS BIGINT) AS failures
    UNION ALL
    SELECT 'fct_sales' AS model, 'not_null' AS check_name, 'sale_date' AS column_name, CAST((SELECT count(*) FILTER (WHERE sale_date IS NULL) FROM gold) AS BIGINT) AS failures
    UNION ALL
    SELECT 'fct_sales' AS model, 'not_null' AS check_name, 'total_sales_usd' AS column_name, CAST((SELECT count(*) FILTER (WHERE total_sales_usd IS NULL) FROM gold) AS BIGINT) AS failures
    UNION ALL
    SELECT 'fct_sales' AS model, 'not_null' AS check_name, 'total_transactions' AS column_name, CAST((SELECT count(*) FILTER (WHERE total_transactions IS NULL) FROM gold) AS BIGINT) AS failures
    UNION ALL
    SELECT 'ref_exchange_rates' AS model, 'not_null' AS check_name, 'currency' AS column_name, CAST((SELECT count(*) FILTER (WHERE currency IS NULL) FROM fx_rates) AS BIGINT) AS failures
    UNION ALL
    SELECT 'ref_exchange_rates' AS model, 'unique' AS check_name, 'currency' AS column_name, CAST((SELECT count(*) FROM (SELECT currency FROM fx_rates WHERE currency IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures
    UNION ALL
    SELECT 'ref_exchange_rates' AS model, 'accepted_values' AS check_name, 'currency' AS column_name, CAST((SELECT count(DISTINCT currency) FILTER (WHERE currency NOT IN ('CLP', 'PEN', 'ARS')) FROM fx_rates) AS BIGINT) AS failures
    UNION ALL
    SELECT 'ref_exchange_rates' AS model, 'not_null' AS check_name, 'rate_to_usd' AS column_name, CAST((SELECT count(*) FILTER (WHERE rate_to_usd IS NULL) FROM fx_rates) AS BIGINT) AS failures
)
SELECT model, check_name, column_name, failures, failures = 0 AS passed FROM r
