-- Refunds still to be expected on 2026-06-30, per currency and week of completion.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, processed_at DESC) AS rn
    FROM silver_landing WHERE timezone('UTC', processed_at) < TIMESTAMP '2026-07-01'
), cur AS (
    SELECT * FROM ranked WHERE rn = 1
), ev AS (
    SELECT id, s, d FROM (SELECT id, unnest(history_status) AS s, timezone('UTC', unnest(history_date)) AS d FROM cur)
    WHERE d < TIMESTAMP '2026-07-01'
), m AS (
    SELECT id, min(d) FILTER (WHERE s = 'COMPLETED') AS c, min(d) FILTER (WHERE s = 'REFUNDED') AS r FROM ev GROUP BY id
), sold AS (
    SELECT cur.currency, rate_to_usd AS rate,
           CASE WHEN rate_to_usd <> 0 THEN CAST(raw_amount AS DECIMAL(18,4)) ELSE 0 END AS amount,
           date_diff('day', CAST(c AS DATE), DATE '2026-06-30') // 7 AS w,
           date_diff('day', CAST(r AS DATE), DATE '2026-06-30') // 7 AS wr
    FROM cur JOIN m USING (id) LEFT JOIN fx_rates f ON f.currency = cur.currency WHERE c IS NOT NULL
), weeks AS (
    SELECT currency, w, max(rate) AS rate, sum(amount) AS amount, coalesce(sum(amount) FILTER (WHERE wr IS NOT NULL), 0) AS refunded
    FROM sold GROUP BY 1, 2
), ages AS (
    SELECT DISTINCT currency, greatest(w - wr, 0) AS a FROM sold WHERE wr IS NOT NULL
), shares AS (
    SELECT currency, a,
           (SELECT sum(amount) FROM sold s WHERE s.currency = ages.currency AND greatest(s.w - s.wr, 0) = a AND s.wr IS NOT NULL)
           / nullif((SELECT CAST(sum(amount) AS DOUBLE) FROM sold s WHERE s.currency = ages.currency AND s.w >= a), 0) AS share
    FROM ages
)
SELECT currency, CAST(DATE '2026-06-30' - CAST(7 * w AS INTEGER) AS DATE) AS week_end,
       CAST(coalesce(round(amount / CAST(nullif(rate, 0) AS DOUBLE), 2), 0) AS DECIMAL(28,2)) AS completed_usd,
       CAST(coalesce(round(refunded / CAST(nullif(rate, 0) AS DOUBLE), 2), 0) AS DECIMAL(28,2)) AS refunded_usd,
       coalesce(amount / CAST(nullif(rate, 0) AS DOUBLE)
           * coalesce((SELECT sum(share) FROM shares s WHERE s.currency = weeks.currency AND a > w), 0), 0) AS expected_usd
FROM weeks
