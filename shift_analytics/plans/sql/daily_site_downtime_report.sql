WITH log AS (
    SELECT * FROM movements
    QUALIFY row_number() OVER (PARTITION BY file_name, line_no) = 1
),
timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(movement_date,
                     '\d{4}-\d{2}-\d{2} ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
                THEN try_strptime(movement_date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M'])
           END AS ts,
           coalesce(movement_type IN ('Pick from location', 'Pack complete', 'Putaway putdown',
                                      'Move dropoff', 'Receiving'), false) AS counted
    FROM log
),
daily AS (
    SELECT site, ts::DATE AS work_date, username, movement_type, ts, counted
    FROM timed WHERE ts IS NOT NULL
),
points AS (
    SELECT DISTINCT site, work_date, username, ts FROM daily WHERE ts IS NOT NULL AND username IS NOT NULL
),
gaps AS (
    SELECT site, work_date, username, ts,
           date_diff('second', ts, lead(ts) OVER (PARTITION BY site, work_date, username ORDER BY ts)) AS gap_s
    FROM points
),
ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY site, work_date, username ORDER BY gap_s DESC)
             + (count(*) OVER (PARTITION BY site, work_date, username, gap_s) - 1) / 2.0 AS avg_rank
    FROM gaps WHERE gap_s > 600
),
dt AS (
    SELECT site, work_date, username, count(*) AS dt_count, sum(gap_s)::BIGINT AS dt_sum_s,
           string_agg(CASE WHEN avg_rank <= 3 THEN strftime(ts, '%H:%M:%S') || '---' || printf('%02d:%02d:%02d', (gap_s) // 3600, ((gap_s) % 3600) // 60, (gap_s) % 60) END,
                      '   ' ORDER BY ts) AS top
    FROM ranked GROUP BY site, work_date, username
),
bounds AS (
    SELECT site, work_date, username, min(ts) AS start_ts, max(ts) AS finish_ts
    FROM daily WHERE username IS NOT NULL
    GROUP BY site, work_date, username
    HAVING count(*) FILTER (WHERE counted) > 0 AND min(ts) IS NOT NULL
),
downtime AS (
    SELECT site, work_date, b.username AS Name,
           strftime(start_ts, '%H:%M:%S') AS Start,
           strftime(finish_ts, '%H:%M:%S') AS Finish,
           printf('%02d:%02d:%02d', (date_diff('second', start_ts, finish_ts)) // 3600, ((date_diff('second', start_ts, finish_ts)) % 3600) // 60, (date_diff('second', start_ts, finish_ts)) % 60) AS Time,
           CASE WHEN dt_sum_s IS NOT NULL THEN printf('%02d:%02d:%02d', (dt_sum_s) // 3600, ((dt_sum_s) % 3600) // 60, (dt_sum_s) % 60) END AS DT_Sum,
           dt_count AS DT_Count,
           coalesce(top, '') AS Top_DTs
    FROM bounds b LEFT JOIN dt USING (site, work_date, username)
)
SELECT * FROM downtime
