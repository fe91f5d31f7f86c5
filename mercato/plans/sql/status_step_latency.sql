-- Nearest-rank median step minutes per store and hour of first CREATED.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, processed_at DESC) AS rn
    FROM silver_landing
), cur AS (
    SELECT * FROM ranked WHERE rn = 1
), ev AS (
    SELECT id, store, unnest(history_status) AS s, timezone('UTC', unnest(history_date)) AS d FROM cur
), m AS (
    SELECT id, any_value(store) AS store_id,
           min(d) FILTER (WHERE s = 'CREATED') AS c, min(d) FILTER (WHERE s = 'PENDING') AS p,
           min(d) FILTER (WHERE s = 'COMPLETED') AS x
    FROM ev GROUP BY id
), st AS (
    SELECT store_id, CAST(hour(c) AS INTEGER) AS hour,
           CAST(date_diff('microsecond', c, p) AS HUGEINT) AS u1, CAST(date_diff('microsecond', p, x) AS HUGEINT) AS u2
    FROM m WHERE c IS NOT NULL
), v AS (
    SELECT store_id, hour,
           CAST(sign(u1) * ((2 * abs(u1) + 600000) // 1200000) * 0.01 AS DECIMAL(18,2)) AS a,
           CAST(sign(u2) * ((2 * abs(u2) + 600000) // 1200000) * 0.01 AS DECIMAL(18,2)) AS b
    FROM st
), ra AS (
    SELECT store_id, hour, a, row_number() OVER (PARTITION BY store_id, hour ORDER BY a) AS k,
           count(*) OVER (PARTITION BY store_id, hour) AS n
    FROM v WHERE a IS NOT NULL
), rb AS (
    SELECT store_id, hour, b, row_number() OVER (PARTITION BY store_id, hour ORDER BY b) AS k,
           count(*) OVER (PARTITION BY store_id, hour) AS n
    FROM v WHERE b IS NOT NULL
), pa AS (
    SELECT store_id, hour, any_value(n) AS n, min(a) FILTER (WHERE k = (n * 50 + 99) // 100) AS med FROM ra GROUP BY 1, 2
), pb AS (
    SELECT store_id, hour, any_value(n) AS n, min(b) FILTER (WHERE k = (n * 50 + 99) // 100) AS med FROM rb GROUP BY 1, 2
)
SELECT coalesce(pa.store_id, pb.store_id) AS store_id, coalesce(pa.hour, pb.hour) AS hour,
       coalesce(pa.n, 0) AS n_to_pending, pa.med AS median_to_pending,
       coalesce(pb.n, 0) AS n_to_completed, pb.med AS median_to_completed
FROM pa FULL JOIN pb ON pa.store_id = pb.store_id AND pa.hour = pb.hour
