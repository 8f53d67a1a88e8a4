WITH log AS (
    SELECT * FROM movements
    QUALIFY row_number() OVER (PARTITION BY file_name, line_no) = 1
),
timed AS (
    SELECT site, username, movement_type,
           CASE WHEN regexp_full_match(movement_date,
                     '\d{4}-\d{2}-\d{2} ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
                THEN try_strptime(movement_date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M'])
           END AS ts
    FROM log
),
uploaded AS (
    SELECT regexp_extract(file_name, 'report_([^_]*)_', 1) AS site, ts::DATE AS work_date, username, count(*) AS uploaded
    FROM {{load_upload_files}}
    WHERE regexp_matches(file_name, 'report_[^_]*_') AND ts IS NOT NULL AND username IS NOT NULL
      AND movement_type IN ('Pick from location', 'Pack complete', 'Putaway putdown', 'Move dropoff', 'Receiving')
    GROUP BY ALL
),
exported AS (
    SELECT site, ts::DATE AS work_date, username, count(*) AS exported
    FROM timed
    WHERE ts IS NOT NULL AND username IS NOT NULL
      AND movement_type IN ('Pick from location', 'Pack complete', 'Putaway putdown', 'Move dropoff', 'Receiving')
    GROUP BY ALL
)
SELECT site, work_date, count(*) AS workers, sum(uploaded)::BIGINT AS uploaded,
       sum(coalesce(exported, 0))::BIGINT AS exported,
       sum(uploaded - coalesce(exported, 0))::BIGINT AS difference,
       count(*) FILTER (WHERE uploaded <> coalesce(exported, 0)) AS workers_differing
FROM uploaded LEFT JOIN exported USING (site, work_date, username)
GROUP BY site, work_date
