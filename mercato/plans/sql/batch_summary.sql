-- Lineage per landed batch.
WITH pairs AS (
    SELECT DISTINCT id, batch_id FROM silver_landing
), firsts AS (
    SELECT id, min(batch_id) AS b0 FROM pairs GROUP BY id
), restated AS (
    SELECT p.batch_id, count(*) FILTER (WHERE p.batch_id > f.b0) AS restated_ids
    FROM pairs p JOIN firsts f ON p.id = f.id GROUP BY p.batch_id
)
SELECT s.batch_id, count(*) AS records, count(DISTINCT s.id) AS distinct_ids, any_value(r.restated_ids) AS restated_ids,
       count(*) - count(DISTINCT s.id) AS repeated_records, sum(len(s.history_status)) AS events,
       min(s.processed_at) AS first_processed_at, max(s.processed_at) AS last_processed_at
FROM silver_landing s JOIN restated r ON s.batch_id = r.batch_id
GROUP BY s.batch_id
