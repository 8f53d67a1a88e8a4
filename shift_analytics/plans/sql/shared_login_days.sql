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
)
SELECT username, ts::DATE AS work_date, count(DISTINCT site) AS sites, count(*) AS rows,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM timed WHERE ts IS NOT NULL AND username IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT site) >= 2
