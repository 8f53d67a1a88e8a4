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
points AS (
    SELECT DISTINCT request_id, username, ts FROM req WHERE ts IS NOT NULL AND username IS NOT NULL
),
gaps AS (
    SELECT request_id, username, ts,
           date_diff('second', ts, lead(ts) OVER (PARTITION BY request_id, username ORDER BY ts)) AS gap_s
    FROM points
),
ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY request_id, username ORDER BY gap_s DESC)
             + (count(*) OVER (PARTITION BY request_id, username, gap_s) - 1) / 2.0 AS avg_rank
    FROM gaps WHERE gap_s > (SELECT r.tolerance_s FROM runnable r WHERE r.request_id = gaps.request_id)
),
dt AS (
    SELECT request_id, username, count(*) AS dt_count, sum(gap_s)::BIGINT AS dt_sum_s,
           string_agg(CASE WHEN avg_rank <= 3 THEN strftime(ts, '%H:%M:%S') || '---' || printf('%02d:%02d:%02d', (gap_s) // 3600, ((gap_s) % 3600) // 60, (gap_s) % 60) END,
                      '   ' ORDER BY ts) AS top
    FROM ranked GROUP BY request_id, username
),
bounds AS (
    SELECT request_id, username, min(ts) AS start_ts, max(ts) AS finish_ts
    FROM req WHERE username IS NOT NULL
    GROUP BY request_id, username
    HAVING count(*) FILTER (WHERE counted) > 0 AND min(ts) IS NOT NULL
),
downtime AS (
    SELECT request_id, b.username AS Name,
           strftime(start_ts, '%H:%M:%S') AS Start,
           strftime(finish_ts, '%H:%M:%S') AS Finish,
           printf('%02d:%02d:%02d', (date_diff('second', start_ts, finish_ts)) // 3600, ((date_diff('second', start_ts, finish_ts)) % 3600) // 60, (date_diff('second', start_ts, finish_ts)) % 60) AS Time,
           CASE WHEN dt_sum_s IS NOT NULL THEN printf('%02d:%02d:%02d', (dt_sum_s) // 3600, ((dt_sum_s) % 3600) // 60, (dt_sum_s) % 60) END AS DT_Sum,
           dt_count AS DT_Count,
           coalesce(top, '') AS Top_DTs
    FROM bounds b LEFT JOIN dt USING (request_id, username)
)
SELECT * FROM downtime
