WITH log AS (
    SELECT * FROM movements
    QUALIFY row_number() OVER (PARTITION BY file_name, line_no) = 1
),
plain AS (
    SELECT *, regexp_replace(regexp_replace(movement_date, '(:\d{2}:\d{2})\.\d+$', '\1'), '^([\d/-]{10})T', '\1 ') AS text
    FROM log
),
orders AS (
    SELECT *, regexp_matches(text, '^\d{2}/\d{2}/\d{4} ') AS slashed,
           regexp_replace(text, '^(\d{2})/(\d{2})/(\d{4}) ', '\3-\2-\1 ') AS by_day,
           regexp_replace(text, '^(\d{2})/(\d{2})/(\d{4}) ', '\3-\1-\2 ') AS by_month
    FROM plain
),
long AS (
    SELECT file_name, line_no, slashed, received_at, way, written,
           CASE WHEN regexp_full_match(written, '\d{4}-\d{2}-\d{2} ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
                THEN try_strptime(written, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) END AS ts
    FROM (SELECT file_name, line_no, slashed, received_at, 'day' AS way, by_day AS written FROM orders
          UNION ALL SELECT file_name, line_no, slashed, received_at, 'month', by_month FROM orders
          UNION ALL SELECT file_name, line_no, slashed, received_at, 'usual', movement_date FROM orders)
),
ranked AS (
    SELECT file_name, way, count(ts) FILTER (WHERE slashed) AS n,
           abs(date_diff('second', max(ts) FILTER (WHERE slashed), date_trunc('second', max(received_at)))) AS off
    FROM long WHERE way <> 'usual' GROUP BY file_name, way
),
chosen AS (
    SELECT file_name, way FROM ranked
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY n DESC, off NULLS LAST, way DESC) = 1
),
wider AS (SELECT l.* FROM long l JOIN chosen USING (file_name, way)),
files AS (
    SELECT DISTINCT w.file_name FROM wider w JOIN long u USING (file_name, line_no)
    WHERE u.way = 'usual' AND u.ts IS NULL AND w.ts IS NOT NULL
),
reports AS (
    WITH movements AS (
        SELECT file_name, line_no, username, movement_type, written AS movement_date
        FROM log JOIN wider USING (file_name, line_no) WHERE file_name IN (SELECT file_name FROM files)
    )
    SELECT r.file_name, Name, l.report_date, r.* EXCLUDE (file_name, Name)
    FROM {{combined_worker_report}} r LEFT JOIN {{file_report_labels}} l ON l.file_name = r.file_name
)
SELECT * FROM reports
