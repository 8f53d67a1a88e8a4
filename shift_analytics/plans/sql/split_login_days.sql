WITH log AS (
    SELECT * FROM movements
    QUALIFY row_number() OVER (PARTITION BY file_name, line_no) = 1
),
timed AS (
    SELECT site, username, lower(trim(username)) AS login,
           CASE WHEN regexp_full_match(movement_date,
                     '\d{4}-\d{2}-\d{2} ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
                THEN try_strptime(movement_date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M'])
           END AS ts,
           coalesce(movement_type IN ('Pick from location', 'Pack complete', 'Putaway putdown',
                                      'Move dropoff', 'Receiving'), false) AS counted
    FROM log
    WHERE username IS NOT NULL
),
people AS (
    SELECT site, ts::DATE AS work_date, login, count(DISTINCT username) AS spellings,
           count(*) FILTER (WHERE counted) AS Figures,
           15 * (date_diff('second', min(ts), max(ts)) // 900) AS minutes
    FROM timed WHERE ts IS NOT NULL GROUP BY ALL
),
hundredths AS (
    SELECT *, Figures * 6000 // minutes AS whole, Figures * 6000 % minutes AS rest
    FROM people WHERE spellings > 1 AND Figures > 0
)
SELECT site, work_date, login, spellings, Figures,
       CASE WHEN minutes > 0 THEN
         (whole + CASE WHEN 2 * rest > minutes OR (2 * rest = minutes AND whole % 2 = 1) THEN 1 ELSE 0 END) / 100.0
       END AS KPI
FROM hundredths
