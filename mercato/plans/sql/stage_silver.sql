-- Every landed record staged: typed amount and zoneless UTC wall-clock times.
SELECT id AS transaction_id, store AS store_id, CAST(raw_amount AS DECIMAL(18,4)) AS raw_amount, currency,
       timezone('UTC', processed_at) AS processed_at, batch_id, history_status,
       list_transform(history_date, lambda x: timezone('UTC', x)) AS history_date
FROM silver_landing
