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
active AS (
    SELECT DISTINCT file_name, username FROM timed WHERE counted AND username IS NOT NULL
),
timeline AS (
    SELECT t.* FROM timed t JOIN active a USING (file_name, username)
),
points AS (
    SELECT DISTINCT file_name, username, ts FROM timeline WHERE ts IS NOT NULL
),
gaps AS (
    SELECT file_name, username, ts,
           date_diff('second', ts, lead(ts) OVER (PARTITION BY file_name, username ORDER BY ts)) AS gap_s
    FROM points
),
qualifying AS (SELECT * FROM gaps WHERE gap_s > 600),
ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY file_name, username ORDER BY gap_s DESC)
             + (count(*) OVER (PARTITION BY file_name, username, gap_s) - 1) / 2.0 AS avg_rank
    FROM qualifying
)
SELECT file_name, username, ts, strftime(ts, '%H:%M:%S') || '---' || printf('%02d:%02d:%02d', (gap_s) // 3600, ((gap_s) % 3600) // 60, (gap_s) % 60) AS label
FROM ranked WHERE avg_rank <= 3
