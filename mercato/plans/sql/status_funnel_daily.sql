-- Created per store, currency and day, and how many ever reached each status.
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
    SELECT id, min(d) FILTER (WHERE s = 'CREATED') AS created_at,
           bool_or(s = 'PENDING') AS p, bool_or(s = 'COMPLETED') AS c, bool_or(s = 'REFUNDED') AS r
    FROM ev GROUP BY id
)
SELECT cur.store AS store_id, cur.currency, CAST(m.created_at AS DATE) AS day, count(*) AS created,
       count(*) FILTER (WHERE p) AS pending, count(*) FILTER (WHERE c) AS completed, count(*) FILTER (WHERE r) AS refunded
FROM cur JOIN m ON cur.id = m.id WHERE m.created_at IS NOT NULL
GROUP BY 1, 2, 3
