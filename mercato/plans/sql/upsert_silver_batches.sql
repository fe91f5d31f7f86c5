-- Final merged Silver: per id, the record with the greatest (batch_id, processed_at).
SELECT DISTINCT id, store, raw_amount, currency, history_status, history_date, processed_at, batch_id
FROM (
    SELECT *, rank() OVER (PARTITION BY id ORDER BY batch_id DESC, processed_at DESC) AS rk FROM silver_landing
) WHERE rk = 1
