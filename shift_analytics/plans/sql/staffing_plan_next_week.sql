WITH log AS (
    SELECT * FROM movements
    QUALIFY row_number() OVER (PARTITION BY file_name, line_no) = 1
),
timed AS (
    SELECT site, username,
           CASE WHEN regexp_full_match(movement_date,
                     '\d{4}-\d{2}-\d{2} ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
                THEN try_strptime(movement_date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M'])
           END AS ts
    FROM log
    WHERE username IS NOT NULL
      AND movement_type IN ('Pick from location', 'Pack complete', 'Putaway putdown', 'Move dropoff', 'Receiving')
),
week AS (
    SELECT date_trunc('week', max(ts)::DATE + 1)::DATE AS monday FROM timed
),
history AS (
    SELECT t.* FROM timed t, week WHERE ts::DATE < monday AND ts::DATE >= monday - 28
),
usual AS (
    SELECT site, isodow(ts) - 1 AS weekday, hour(ts) AS hour, count(*) AS figures,
           count(DISTINCT (username, ts::DATE)) AS workers
    FROM history GROUP BY ALL
),
paces AS (
    SELECT site, sum(figures) / sum(workers) AS pace FROM usual GROUP BY site
)
SELECT p.site, monday + to_days(d::INT) + to_hours(h::INT) AS hour_start,
       coalesce(figures, 0) / 4 AS figures_expected,
       coalesce(figures, 0) / 4 / pace AS workers_needed,
       coalesce(workers, 0) / 4 AS workers_usual
FROM paces p, week, range(7) AS days(d), range(24) AS hours(h)
LEFT JOIN usual u ON u.site = p.site AND u.weekday = d AND u.hour = h
