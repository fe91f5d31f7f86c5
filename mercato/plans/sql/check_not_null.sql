-- Staged landing rows whose store is NULL (an empty store passes).
SELECT id AS transaction_id FROM landing_sales_json WHERE store IS NULL
