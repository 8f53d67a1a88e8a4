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
lists AS (
    SELECT unnest(['Pick from location', 'Pack complete', 'Putaway putdown', 'Move dropoff', 'Receiving']) AS intended
)
SELECT t.site, t.movement_type, l.intended, count(*) AS rows
FROM timed t JOIN lists l ON lower(trim(t.movement_type)) = lower(l.intended)
WHERE t.movement_type NOT IN ('Pick from location', 'Pack complete', 'Putaway putdown', 'Move dropoff', 'Receiving')
GROUP BY ALL
