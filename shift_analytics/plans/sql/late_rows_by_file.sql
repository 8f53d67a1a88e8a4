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
lagged AS (
    SELECT *, floor(date_diff('microsecond', ts, received_at) / 1000000)::BIGINT AS lag_s
    FROM timed WHERE ts IS NOT NULL
)
SELECT file_name, max(received_at) AS received_at, min(lag_s) AS min_lag_s, max(lag_s) AS max_lag_s,
       count(DISTINCT ts::DATE) AS days_covered, count(*) FILTER (WHERE lag_s > 86400) AS late_rows
FROM lagged GROUP BY file_name
