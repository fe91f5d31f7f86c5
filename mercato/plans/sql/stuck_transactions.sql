-- Created, never completed nor refunded, silent for over 48 hours before the latest event.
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
    SELECT cur.id, cur.store, cur.currency,
           (SELECT min(d) FILTER (WHERE s = 'CREATED') FROM ev WHERE ev.id = cur.id) AS created_at,
           (SELECT max(d) FROM ev WHERE ev.id = cur.id) AS last_event_at,
           cur.history_status[len(cur.history_status)] AS last_status,
           list_contains(cur.history_status, 'COMPLETED') OR list_contains(cur.history_status, 'REFUNDED') AS done
    FROM cur
), latest AS (SELECT max(last_event_at) AS t FROM m)
SELECT id AS transaction_id, store AS store_id, currency, created_at, last_event_at, last_status
FROM m, latest
WHERE created_at IS NOT NULL AND NOT done AND last_event_at < latest.t - INTERVAL 48 HOUR
