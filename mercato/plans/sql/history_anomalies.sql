-- Suspicious histories of current Silver, one boolean per kind.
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
    SELECT cur.id,
           len(cur.history_status) = 0 AS empty_history,
           NOT list_contains(cur.history_status, 'CREATED') AS never_created,
           len(list_filter(cur.history_status, lambda x: x = 'CREATED')) >= 2 AS repeated_created,
           coalesce((SELECT min(d) FILTER (WHERE s = 'COMPLETED') < min(d) FILTER (WHERE s = 'CREATED') FROM ev WHERE ev.id = cur.id), false) AS completed_before_created,
           coalesce((SELECT count(*) > count(DISTINCT (s, d)) FROM ev WHERE ev.id = cur.id), false) AS duplicate_events,
           list_contains(cur.history_status, 'REFUNDED') AND NOT list_contains(cur.history_status, 'COMPLETED') AS refunded_without_completion
    FROM cur
)
SELECT * FROM m
WHERE empty_history OR never_created OR repeated_created OR completed_before_created OR duplicate_events OR refunded_without_completion
