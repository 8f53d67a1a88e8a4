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
ct AS (SELECT * FROM timed WHERE counted AND ts IS NOT NULL),
m AS (
    SELECT site, date_trunc('week', ts)::DATE AS week_start, movement_type, count(*) AS figures
    FROM ct GROUP BY ALL
)
SELECT *, figures / sum(figures) OVER (PARTITION BY site, week_start) AS share FROM m
