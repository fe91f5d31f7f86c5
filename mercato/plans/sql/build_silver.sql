-- Silver from the feeds with the default run parameters: the kept sale line per id and its sorted valid logs.
WITH routed_sales AS (
    WITH lines AS (
        SELECT file_name, line_no, line, strpos(line, '"') > 0 AS q, string_split(line, ',') AS plain,
               regexp_extract_all(',' || line, ',(?:"((?:[^"]|"")*)"?([^,]*)|([^,]*))', 1) AS g1,
               regexp_extract_all(',' || line, ',(?:"((?:[^"]|"")*)"?([^,]*)|([^,]*))', 2) AS g2,
               regexp_extract_all(',' || line, ',(?:"((?:[^"]|"")*)"?([^,]*)|([^,]*))', 3) AS g3
        FROM sale_feed WHERE line_no <> 1
    ), f AS (
        SELECT file_name, line_no, line,
               CASE WHEN NOT q THEN plain[1] WHEN len(g1) >= 1 THEN replace(coalesce(g1[1], ''), '""', '"') || coalesce(g2[1], '') || coalesce(g3[1], '') END AS transaction_id,
               CASE WHEN NOT q THEN plain[2] WHEN len(g1) >= 2 THEN replace(coalesce(g1[2], ''), '""', '"') || coalesce(g2[2], '') || coalesce(g3[2], '') END AS store_id,
               CASE WHEN NOT q THEN plain[3] WHEN len(g1) >= 3 THEN replace(coalesce(g1[3], ''), '""', '"') || coalesce(g2[3], '') || coalesce(g3[3], '') END AS sku,
               CASE WHEN NOT q THEN plain[4] WHEN len(g1) >= 4 THEN replace(coalesce(g1[4], ''), '""', '"') || coalesce(g2[4], '') || coalesce(g3[4], '') END AS amount,
               CASE WHEN NOT q THEN plain[5] WHEN len(g1) >= 5 THEN replace(coalesce(g1[5], ''), '""', '"') || coalesce(g2[5], '') || coalesce(g3[5], '') END AS currency
        FROM lines
    ), t AS (
        SELECT *, coalesce(regexp_replace(transaction_id, '^[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS tid, coalesce(regexp_replace(store_id, '^[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS tstore, coalesce(regexp_replace(sku, '^[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS tsku,
               coalesce(regexp_replace(amount, '^[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS tamt, coalesce(regexp_replace(currency, '^[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS tcur
        FROM f
    ), r AS (
        SELECT *, CASE WHEN regexp_matches(tamt, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN try_cast(tamt AS DECIMAL(18,4)) END AS amt FROM t
    )
    SELECT file_name, line_no, line, store_id AS raw_store, tid, tstore, tsku, amt, tcur,
           CASE WHEN line = '' THEN 'CSV parse error: empty line'
                WHEN tid = '' THEN 'Missing required field: transaction_id'
                WHEN tsku = '' THEN 'Missing required field: sku'
                WHEN tcur NOT IN ('CLP', 'PEN', 'ARS') THEN 'Invalid currency: ' || coalesce(currency, '')
                WHEN amt IS NULL THEN 'Financial anomaly: not a number'
                WHEN amt <= 0 THEN 'Financial anomaly: not positive' END AS reason
    FROM r
), routed_logs AS (
    WITH lines AS (
        SELECT file_name, line_no, line, strpos(line, '"') > 0 AS q, string_split(line, ',') AS plain,
               regexp_extract_all(',' || line, ',(?:"((?:[^"]|"")*)"?([^,]*)|([^,]*))', 1) AS g1,
               regexp_extract_all(',' || line, ',(?:"((?:[^"]|"")*)"?([^,]*)|([^,]*))', 2) AS g2,
               regexp_extract_all(',' || line, ',(?:"((?:[^"]|"")*)"?([^,]*)|([^,]*))', 3) AS g3
        FROM status_feed WHERE line_no <> 1
    ), f AS (
        SELECT file_name, line_no, line,
               CASE WHEN NOT q THEN plain[1] WHEN len(g1) >= 1 THEN replace(coalesce(g1[1], ''), '""', '"') || coalesce(g2[1], '') || coalesce(g3[1], '') END AS transaction_id,
               CASE WHEN NOT q THEN plain[2] WHEN len(g1) >= 2 THEN replace(coalesce(g1[2], ''), '""', '"') || coalesce(g2[2], '') || coalesce(g3[2], '') END AS status_name,
               CASE WHEN NOT q THEN plain[3] WHEN len(g1) >= 3 THEN replace(coalesce(g1[3], ''), '""', '"') || coalesce(g2[3], '') || coalesce(g3[3], '') END AS status_date
        FROM lines
    ), t AS (
        SELECT *, coalesce(regexp_replace(transaction_id, '^[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS tid, coalesce(regexp_replace(status_name, '^[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS tstatus, coalesce(regexp_replace(status_date, '^[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS tdate FROM f
    ), r AS (
        SELECT *, CASE WHEN regexp_matches(tdate, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}:[0-9]{2})?$') AND CAST(substr(tdate, 12, 2) AS INTEGER) < 24
                       THEN try_cast(replace(regexp_extract(tdate, '^(.{16}[^Z+-]*)', 1), 'T', ' ') AS TIMESTAMP) END AS ts
        FROM t
    )
    SELECT file_name, line_no, line, tid, tstatus, ts,
           CASE WHEN line = '' THEN 'CSV parse error: empty line'
                WHEN tid = '' THEN 'Missing required field: transaction_id'
                WHEN tstatus = '' THEN 'Missing required field: status_name'
                WHEN tdate = '' THEN 'Missing required field: status_date'
                WHEN tstatus NOT IN ('CREATED', 'PENDING', 'COMPLETED', 'REFUNDED') THEN 'Invalid status: ' || coalesce(status_name, '')
                WHEN ts IS NULL THEN 'Invalid date: ' || coalesce(status_date, '') END AS reason
    FROM r
), vs AS (
    SELECT file_name, line_no, tid AS transaction_id, tstore AS store_id, tsku AS sku, amt AS amount, tcur AS currency
    FROM routed_sales WHERE reason IS NULL
), vl AS (
    SELECT file_name, line_no, tid AS transaction_id, tstatus AS status, ts AS status_date FROM routed_logs WHERE reason IS NULL
), firsts AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY file_name, line_no) AS rn FROM vs) WHERE rn = 1
), hist AS (
    SELECT transaction_id, list(status ORDER BY status_date, status) AS hs, list(status_date ORDER BY status_date, status) AS hd
    FROM vl WHERE transaction_id IN (SELECT transaction_id FROM firsts) GROUP BY 1
)
SELECT f.transaction_id AS id, f.store_id AS store, CAST(f.amount AS DOUBLE) AS raw_amount, f.currency,
       coalesce(h.hs, CAST([] AS VARCHAR[])) AS history_status, coalesce(h.hd, CAST([] AS TIMESTAMP[])) AS history_date,
       TIMESTAMP '2026-07-01 03:15:00' AS processed_at, '20260701031500' AS batch_id
FROM firsts f LEFT JOIN hist h ON f.transaction_id = h.transaction_id
