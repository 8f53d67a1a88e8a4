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
SELECT file_name, username AS Name, count(*) AS Figures,
           count(*) FILTER (WHERE movement_type = 'Pick from location') AS Picks,
           count(*) FILTER (WHERE movement_type = 'Pack complete') AS Packs,
           count(*) FILTER (WHERE movement_type = 'Putaway putdown') AS Putaway,
           count(*) FILTER (WHERE movement_type = 'Move dropoff') AS Moves,
           count(*) FILTER (WHERE movement_type = 'Receiving') AS Rcv
FROM timed WHERE counted GROUP BY file_name, username
