-- How records of ids landed in several batches changed from first to last landing.
WITH r AS (
    SELECT *,
           row_number() OVER (PARTITION BY id ORDER BY batch_id ASC, processed_at DESC) AS rf,
           row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, processed_at DESC) AS rl,
           count(DISTINCT batch_id) OVER (PARTITION BY id) AS nb
    FROM silver_landing
), f AS (SELECT id, nb, batch_id, history_status FROM r WHERE rf = 1),
   l AS (SELECT id, batch_id, history_status FROM r WHERE rl = 1)
SELECT f.id, CAST(f.nb AS BIGINT) AS batches, f.batch_id AS first_batch_id, l.batch_id AS last_batch_id,
       CAST(len(f.history_status) AS INTEGER) AS first_events, CAST(len(l.history_status) AS INTEGER) AS last_events,
       list_sort(list_distinct(list_filter(l.history_status, lambda x: NOT list_contains(f.history_status, x)))) AS added_statuses
FROM f JOIN l ON f.id = l.id WHERE f.nb >= 2
