WITH lines AS (
    SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS text FROM upload_lines
),
split AS (
    SELECT *,
           list_transform(regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1),
                          lambda f: CASE WHEN len(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                         THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM lines
),
headers AS (
    SELECT file_name, fields AS header, len(fields) AS header_fields,
           list_contains(fields, 'Username') AS has_username,
           list_contains(fields, 'Username') AND list_contains(fields, 'Movement Type')
             AND list_contains(fields, 'Movement Date') AS header_ok
    FROM split WHERE line_no = 1
),
data AS (
    SELECT s.*, h.header, h.header_fields, h.has_username, h.header_ok,
           CASE WHEN s.text = '' THEN 'empty'
                WHEN len(s.fields) > h.header_fields THEN 'surplus'
                WHEN len(s.fields) < h.header_fields THEN 'short'
                ELSE 'kept' END AS kind
    FROM split s LEFT JOIN headers h USING (file_name)
    WHERE s.line_no > 1
),
valued AS (
    SELECT file_name, line_no, kind, has_username, header_ok,
           nullif(fields[list_position(header, 'Username')], '') AS username,
           nullif(fields[list_position(header, 'Movement Type')], '') AS movement_type,
           nullif(fields[list_position(header, 'Movement Date')], '') AS movement_date,
           nullif(fields[list_position(header, 'Location')], '') AS location
    FROM data
),
present AS (SELECT DISTINCT file_name FROM upload_lines),
validation AS (
    SELECT r.request_id, r.file_name,
           CASE WHEN p.file_name IS NULL THEN 'missing_file'
                WHEN NOT coalesce(h.header_ok, false) THEN 'bad_header'
                WHEN (CASE WHEN tolerance IS NULL THEN 600
                WHEN regexp_full_match(trim(tolerance), '\d+:[0-5]\d:[0-5]\d')
                THEN TRY_CAST(split_part(trim(tolerance), ':', 1) AS BIGINT) * 3600
                     + CAST(split_part(trim(tolerance), ':', 2) AS BIGINT) * 60
                     + CAST(split_part(trim(tolerance), ':', 3) AS BIGINT)
           END) IS NULL THEN 'bad_tolerance'
                ELSE 'ok' END AS status,
           CASE WHEN tolerance IS NULL THEN 600
                WHEN regexp_full_match(trim(tolerance), '\d+:[0-5]\d:[0-5]\d')
                THEN TRY_CAST(split_part(trim(tolerance), ':', 1) AS BIGINT) * 3600
                     + CAST(split_part(trim(tolerance), ':', 2) AS BIGINT) * 60
                     + CAST(split_part(trim(tolerance), ':', 3) AS BIGINT)
           END AS tolerance_s
    FROM report_requests r
    LEFT JOIN present p USING (file_name)
    LEFT JOIN headers h USING (file_name)
),
runnable AS (SELECT request_id, file_name, tolerance_s FROM validation WHERE status = 'ok'),
scanned AS (
    SELECT file_name, line_no, username, movement_type, movement_date, location
    FROM valued WHERE has_username AND kind IN ('short', 'kept')
),
req AS (
    SELECT r.request_id, r.tolerance_s, s.username, s.movement_type,
           CASE WHEN regexp_full_match(movement_date,
                     '\d{4}-\d{2}-\d{2} ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
                THEN try_strptime(movement_date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M'])
           END AS ts,
           coalesce(movement_type IN ('Pick from location', 'Pack complete', 'Putaway putdown', 'Move dropoff', 'Receiving'), false) AS counted
    FROM runnable r JOIN scanned s USING (file_name)
),
agg AS (
    SELECT request_id, username,
           count(*) FILTER (WHERE counted) AS Figures,
           count(*) FILTER (WHERE movement_type = 'Pick from location') AS Picks,
           count(*) FILTER (WHERE movement_type = 'Pack complete') AS Packs,
           count(*) FILTER (WHERE movement_type = 'Putaway putdown') AS Putaway,
           count(*) FILTER (WHERE movement_type = 'Move dropoff') AS Moves,
           count(*) FILTER (WHERE movement_type = 'Receiving') AS Rcv,
           count(*) FILTER (WHERE counted AND hour(ts) = 6) AS "7am",
           count(*) FILTER (WHERE counted AND hour(ts) = 7) AS "8am",
           count(*) FILTER (WHERE counted AND hour(ts) = 8) AS "9am",
           count(*) FILTER (WHERE counted AND hour(ts) = 9) AS "10am",
           count(*) FILTER (WHERE counted AND hour(ts) = 10) AS "11am",
           count(*) FILTER (WHERE counted AND hour(ts) = 11) AS "12pm",
           count(*) FILTER (WHERE counted AND hour(ts) = 12) AS "13pm",
           count(*) FILTER (WHERE counted AND hour(ts) = 13) AS "14pm",
           count(*) FILTER (WHERE counted AND hour(ts) = 14) AS "15pm",
           count(*) FILTER (WHERE counted AND hour(ts) = 15) AS "16pm",
           count(*) FILTER (WHERE counted AND hour(ts) = 16) AS "17pm",
           count(*) FILTER (WHERE counted AND hour(ts) = 17) AS "18pm",
           count(*) FILTER (WHERE counted AND hour(ts) = 18) AS "19pm",
           count(*) FILTER (WHERE counted AND hour(ts) = 19) AS "20pm",
           count(*) FILTER (WHERE counted AND hour(ts) = 20) AS "21pm",
           count(*) FILTER (WHERE counted AND hour(ts) = 21) AS "22pm",
           count(*) FILTER (WHERE counted AND hour(ts) = 22) AS "23pm",
           min(ts) AS start_ts, max(ts) AS finish_ts
    FROM req GROUP BY request_id, username
),
figures AS (
    SELECT request_id, username AS Name, Figures,
           CASE WHEN username IS NOT NULL THEN
             CASE WHEN (CAST(15 * floor((date_diff('second', start_ts, finish_ts)) / 900) AS BIGINT)) > 0 THEN ((((Figures) * 6000) // (CAST(15 * floor((date_diff('second', start_ts, finish_ts)) / 900) AS BIGINT))) + CASE WHEN 2 * (((Figures) * 6000) % (CAST(15 * floor((date_diff('second', start_ts, finish_ts)) / 900) AS BIGINT))) > (CAST(15 * floor((date_diff('second', start_ts, finish_ts)) / 900) AS BIGINT)) THEN 1 WHEN 2 * (((Figures) * 6000) % (CAST(15 * floor((date_diff('second', start_ts, finish_ts)) / 900) AS BIGINT))) = (CAST(15 * floor((date_diff('second', start_ts, finish_ts)) / 900) AS BIGINT)) THEN (((Figures) * 6000) // (CAST(15 * floor((date_diff('second', start_ts, finish_ts)) / 900) AS BIGINT))) % 2 ELSE 0 END) / 100.0 END
           END AS KPI,
           Picks, Packs, Putaway, Moves, Rcv, "7am", "8am", "9am", "10am", "11am", "12pm", "13pm", "14pm", "15pm", "16pm", "17pm", "18pm", "19pm", "20pm", "21pm", "22pm", "23pm"
    FROM agg WHERE Figures > 0
)
SELECT * FROM figures
