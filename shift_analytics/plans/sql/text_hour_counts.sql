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
           count(*) FILTER (WHERE true AND coalesce(contains(movement_date, ' 06:'), false)) AS "7am",
           count(*) FILTER (WHERE true AND coalesce(contains(movement_date, ' 07:'), false)) AS "8am",
           count(*) FILTER (WHERE true AND coalesce(contains(movement_date, ' 08:'), false)) AS "9am",
           count(*) FILTER (WHERE true AND coalesce(contains(movement_date, ' 09:'), false)) AS "10am",
           count(*) FILTER (WHERE true AND coalesce(contains(movement_date, ' 10:'), false)) AS "11am",
           count(*) FILTER (WHERE true AND coalesce(contains(movement_date, ' 11:'), false)) AS "12pm",
           count(*) FILTER (WHERE true AND coalesce(contains(movement_date, ' 12:'), false)) AS "13pm",
           count(*) FILTER (WHERE true AND coalesce(contains(movement_date, ' 13:'), false)) AS "14pm",
           count(*) FILTER (WHERE true AND coalesce(contains(movement_date, ' 14:'), false)) AS "15pm",
           count(*) FILTER (WHERE true AND coalesce(contains(movement_date, ' 15:'), false)) AS "16pm",
           count(*) FILTER (WHERE true AND coalesce(contains(movement_date, ' 16:'), false)) AS "17pm",
           count(*) FILTER (WHERE true AND coalesce(contains(movement_date, ' 17:'), false)) AS "18pm",
           count(*) FILTER (WHERE true AND coalesce(contains(movement_date, ' 18:'), false)) AS "19pm",
           count(*) FILTER (WHERE true AND coalesce(contains(movement_date, ' 19:'), false)) AS "20pm",
           count(*) FILTER (WHERE true AND coalesce(contains(movement_date, ' 20:'), false)) AS "21pm",
           count(*) FILTER (WHERE true AND coalesce(contains(movement_date, ' 21:'), false)) AS "22pm",
           count(*) FILTER (WHERE true AND coalesce(contains(movement_date, ' 22:'), false)) AS "23pm"
FROM timed WHERE counted GROUP BY file_name, username
