-- Each sales data line split into its five raw text fields, quotes honoured.
WITH lines AS (
    SELECT file_name, line_no, line, strpos(line, '"') > 0 AS q, string_split(line, ',') AS plain,
           regexp_extract_all(',' || line, ',(?:"((?:[^"]|"")*)"?([^,]*)|([^,]*))', 1) AS g1,
           regexp_extract_all(',' || line, ',(?:"((?:[^"]|"")*)"?([^,]*)|([^,]*))', 2) AS g2,
           regexp_extract_all(',' || line, ',(?:"((?:[^"]|"")*)"?([^,]*)|([^,]*))', 3) AS g3
    FROM sale_feed WHERE line_no <> 1
)
SELECT file_name, line_no,
       CASE WHEN NOT q THEN plain[1] WHEN len(g1) >= 1 THEN replace(coalesce(g1[1], ''), '""', '"') || coalesce(g2[1], '') || coalesce(g3[1], '') END AS transaction_id,
           CASE WHEN NOT q THEN plain[2] WHEN len(g1) >= 2 THEN replace(coalesce(g1[2], ''), '""', '"') || coalesce(g2[2], '') || coalesce(g3[2], '') END AS store_id,
           CASE WHEN NOT q THEN plain[3] WHEN len(g1) >= 3 THEN replace(coalesce(g1[3], ''), '""', '"') || coalesce(g2[3], '') || coalesce(g3[3], '') END AS sku,
           CASE WHEN NOT q THEN plain[4] WHEN len(g1) >= 4 THEN replace(coalesce(g1[4], ''), '""', '"') || coalesce(g2[4], '') || coalesce(g3[4], '') END AS amount,
           CASE WHEN NOT q THEN plain[5] WHEN len(g1) >= 5 THEN replace(coalesce(g1[5], ''), '""', '"') || coalesce(g2[5], '') || coalesce(g3[5], '') END AS currency
FROM lines
