-- Valid sales lines, trimmed and typed, by the rules in their order.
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
    SELECT file_name, line_no, line, coalesce(regexp_replace(transaction_id, '^[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS tid, coalesce(regexp_replace(store_id, '^[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS tstore,
           coalesce(regexp_replace(sku, '^[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS tsku, coalesce(regexp_replace(amount, '^[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS tamt, coalesce(regexp_replace(currency, '^[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS tcur
    FROM f
), r AS (
    SELECT *, CASE WHEN regexp_matches(tamt, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN try_cast(tamt AS DECIMAL(18,4)) END AS amount FROM t
)
SELECT file_name, line_no, tid AS transaction_id, tstore AS store_id, tsku AS sku, amount, tcur AS currency
FROM r
WHERE line <> '' AND tid <> '' AND tsku <> '' AND tcur IN ('CLP', 'PEN', 'ARS') AND amount IS NOT NULL AND amount > 0
