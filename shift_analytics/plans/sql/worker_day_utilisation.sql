WITH log AS (
    SELECT * FROM movements
    QUALIFY row_number() OVER (PARTITION BY file_name, line_no) = 1
),
timed AS (
    SELECT site, username,
           CASE WHEN regexp_full_match(movement_date,
                     '\d{4}-\d{2}-\d{2} ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
                THEN try_strptime(movement_date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M'])
           END AS ts,
           coalesce(movement_type IN ('Pick from location', 'Pack complete', 'Putaway putdown',
                                      'Move dropoff', 'Receiving'), false) AS counted
    FROM log
    WHERE username IS NOT NULL
),
rows AS (
    SELECT *, ts::DATE AS work_date FROM timed WHERE ts IS NOT NULL
    QUALIFY bool_or(counted) OVER (PARTITION BY site, ts::DATE, username)
),
gaps AS (
    SELECT *, date_diff('second', lag(ts) OVER w, ts) AS gap_s
    FROM rows WINDOW w AS (PARTITION BY site, work_date, username ORDER BY ts)
),
days AS (
    SELECT site, date_trunc('week', work_date)::DATE AS week_start, work_date, username AS Name,
           date_diff('second', min(ts), max(ts)) AS span_s,
           coalesce(sum(gap_s) FILTER (WHERE gap_s <= 600), 0)::BIGINT AS session_s,
           coalesce(sum(gap_s) FILTER (WHERE gap_s > 600), 0)::BIGINT AS downtime_s
    FROM gaps GROUP BY ALL
)
SELECT *, session_s / nullif(span_s, 0) AS session_share, downtime_s / nullif(span_s, 0) AS downtime_share,
       sum(session_s) OVER week / nullif(sum(span_s) OVER week, 0) AS week_session_share,
       sum(downtime_s) OVER week / nullif(sum(span_s) OVER week, 0) AS week_downtime_share
FROM days WINDOW week AS (PARTITION BY site, week_start)
