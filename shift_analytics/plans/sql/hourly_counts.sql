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
SELECT file_name, username AS Name,
           count(*) FILTER (WHERE true AND hour(ts) = 6) AS "7am",
           count(*) FILTER (WHERE true AND hour(ts) = 7) AS "8am",
           count(*) FILTER (WHERE true AND hour(ts) = 8) AS "9am",
           count(*) FILTER (WHERE true AND hour(ts) = 9) AS "10am",
           count(*) FILTER (WHERE true AND hour(ts) = 10) AS "11am",
           count(*) FILTER (WHERE true AND hour(ts) = 11) AS "12pm",
           count(*) FILTER (WHERE true AND hour(ts) = 12) AS "13pm",
           count(*) FILTER (WHERE true AND hour(ts) = 13) AS "14pm",
           count(*) FILTER (WHERE true AND hour(ts) = 14) AS "15pm",
           count(*) FILTER (WHERE true AND hour(ts) = 15) AS "16pm",
           count(*) FILTER (WHERE true AND hour(ts) = 16) AS "17pm",
           count(*) FILTER (WHERE true AND hour(ts) = 17) AS "18pm",
           count(*) FILTER (WHERE true AND hour(ts) = 18) AS "19pm",
           count(*) FILTER (WHERE true AND hour(ts) = 19) AS "20pm",
           count(*) FILTER (WHERE true AND hour(ts) = 20) AS "21pm",
           count(*) FILTER (WHERE true AND hour(ts) = 21) AS "22pm",
           count(*) FILTER (WHERE true AND hour(ts) = 22) AS "23pm"
FROM timed WHERE counted GROUP BY file_name, username
