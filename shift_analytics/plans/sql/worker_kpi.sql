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
agg AS (
    SELECT file_name, username,
           count(*) FILTER (WHERE counted) AS Figures,
           CASE WHEN username IS NOT NULL THEN date_diff('second', min(ts), max(ts)) END AS span_s
    FROM timed GROUP BY file_name, username
)
SELECT file_name, username AS Name, Figures, span_s,
       CAST(15 * floor((span_s) / 900) AS BIGINT) AS minutes,
       CASE WHEN (CAST(15 * floor((span_s) / 900) AS BIGINT)) > 0 THEN ((((Figures) * 6000) // (CAST(15 * floor((span_s) / 900) AS BIGINT))) + CASE WHEN 2 * (((Figures) * 6000) % (CAST(15 * floor((span_s) / 900) AS BIGINT))) > (CAST(15 * floor((span_s) / 900) AS BIGINT)) THEN 1 WHEN 2 * (((Figures) * 6000) % (CAST(15 * floor((span_s) / 900) AS BIGINT))) = (CAST(15 * floor((span_s) / 900) AS BIGINT)) THEN (((Figures) * 6000) // (CAST(15 * floor((span_s) / 900) AS BIGINT))) % 2 ELSE 0 END) / 100.0 END AS KPI
FROM agg WHERE Figures > 0
