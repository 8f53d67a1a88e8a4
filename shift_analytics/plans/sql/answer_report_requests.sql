WITH checked AS (
    SELECT v.*, r.file_name, r.requested_at
    FROM {{request_validation}} v JOIN report_requests r USING (request_id)
),
shared AS (
    SELECT request_id, first_value(request_id) OVER (PARTITION BY file_name, tolerance_s ORDER BY requested_at, request_id) AS made_for
    FROM checked WHERE status = 'ok'
),
figures AS (SELECT request_id, count(*) AS n FROM {{request_figures_report}} GROUP BY request_id),
downtime AS (SELECT request_id, count(*) AS n FROM {{request_downtime_report}} GROUP BY request_id)
SELECT c.request_id, c.status, c.tolerance_s, s.made_for AS report_request_id, l.output_name,
       CASE WHEN c.status = 'ok' THEN coalesce(f.n, 0) END AS figures_rows,
       CASE WHEN c.status = 'ok' THEN coalesce(d.n, 0) END AS downtime_rows
FROM checked c
LEFT JOIN shared s USING (request_id)
LEFT JOIN {{request_report_labels}} l USING (request_id)
LEFT JOIN figures f USING (request_id)
LEFT JOIN downtime d USING (request_id)
