-- Valid status-log lines: trimmed id and status, the written time read as UTC.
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
    SELECT file_name, line_no, line, coalesce(regexp_replace(transaction_id, '^[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS tid, coalesce(regexp_replace(status_name, '^[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS tstatus,
           coalesce(regexp_replace(status_date, '^[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS tdate
    FROM f
), r AS (
    SELECT *, CASE WHEN regexp_matches(tdate, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}:[0-9]{2})?$') AND CAST(substr(tdate, 12, 2) AS INTEGER) < 24
                   THEN try_cast(replace(regexp_extract(tdate, '^(.{16}[^Z+-]*)', 1), 'T', ' ') AS TIMESTAMP) END AS ts
    FROM t
)
SELECT file_name, line_no, tid AS transaction_id, tstatus AS status, ts AS status_date
FROM r
WHERE line <> '' AND tid <> '' AND tstatus <> '' AND tdate <> ''
  AND tstatus IN ('CREATED', 'PENDING', 'COMPLETED', 'REFUNDED') AND ts IS NOT NULL
