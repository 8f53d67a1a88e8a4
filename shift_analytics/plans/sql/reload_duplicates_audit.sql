WITH per_line AS (
    SELECT file_name, line_no, count(*) AS copies FROM movements GROUP BY ALL
)
SELECT file_name, sum(copies)::BIGINT AS rows_stored, count(*) AS distinct_lines,
       count(*) FILTER (WHERE copies > 1) AS repeated_lines,
       (sum(copies) - count(*))::BIGINT AS extra_rows
FROM per_line GROUP BY file_name HAVING count(*) FILTER (WHERE copies > 1) > 0
