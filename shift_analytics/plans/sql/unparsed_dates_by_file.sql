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
SELECT file_name, count(*) AS rows,
       count(*) FILTER (WHERE movement_date IS NULL) AS null_date_rows,
       count(*) FILTER (WHERE movement_date IS NOT NULL AND ts IS NULL) AS unreadable_rows,
       min(movement_date) FILTER (WHERE movement_date IS NOT NULL AND ts IS NULL) AS sample_text
FROM timed GROUP BY file_name HAVING count(*) FILTER (WHERE ts IS NULL) > 0
