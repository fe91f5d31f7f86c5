-- Restated ids whose store, amount or currency changed from the first to the last landing.
WITH r AS (
    SELECT *,
           row_number() OVER (PARTITION BY id ORDER BY batch_id ASC, processed_at DESC) AS rf,
           row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, processed_at DESC) AS rl,
           count(DISTINCT batch_id) OVER (PARTITION BY id) AS nb
    FROM silver_landing
), f AS (SELECT * FROM r WHERE rf = 1), l AS (SELECT * FROM r WHERE rl = 1)
SELECT f.id, f.batch_id AS first_batch_id, l.batch_id AS last_batch_id,
       f.store AS first_store, l.store AS last_store, f.raw_amount AS first_amount, l.raw_amount AS last_amount,
       f.currency AS first_currency, l.currency AS last_currency
FROM f JOIN l ON f.id = l.id
WHERE f.nb >= 2 AND (f.store IS DISTINCT FROM l.store OR f.raw_amount IS DISTINCT FROM l.raw_amount OR f.currency IS DISTINCT FROM l.currency)
