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
daily AS (
    SELECT site, ts::DATE AS work_date, username, movement_type, ts, counted
    FROM timed WHERE ts IS NOT NULL
),
agg AS (
    SELECT site, work_date, username,
           count(*) FILTER (WHERE counted) AS Figures,
           count(*) FILTER (WHERE movement_type = 'Pick from location') AS Picks,
           count(*) FILTER (WHERE movement_type = 'Pack complete') AS Packs,
           count(*) FILTER (WHERE movement_type = 'Putaway putdown') AS Putaway,
           count(*) FILTER (WHERE movement_type = 'Move dropoff') AS Moves,
           count(*) FILTER (WHERE movement_type = 'Receiving') AS Rcv,
           count(*) FILTER (WHERE counted AND hour(ts) = 6) AS "7am",
           count(*) FILTER (WHERE counted AND hour(ts) = 7) AS "8am",
           count(*) FILTER (WHERE counted AND hour(ts) = 8) AS "9am",
           count(*) FILTER (WHERE counted AND hour(ts) = 9) AS "10am",
           count(*) FILTER (WHERE counted AND hour(ts) = 10) AS "11am",
           count(*) FILTER (WHERE counted AND hour(ts) = 11) AS "12pm",
           count(*) FILTER (WHERE counted AND hour(ts) = 12) AS "13pm",
           count(*) FILTER (WHERE counted AND hour(ts) = 13) AS "14pm",
           count(*) FILTER (WHERE counted AND hour(ts) = 14) AS "15pm",
           count(*) FILTER (WHERE counted AND hour(ts) = 15) AS "16pm",
           count(*) FILTER (WHERE counted AND hour(ts) = 16) AS "17pm",
           count(*) FILTER (WHERE counted AND hour(ts) = 17) AS "18pm",
           count(*) FILTER (WHERE counted AND hour(ts) = 18) AS "19pm",
           count(*) FILTER (WHERE counted AND hour(ts) = 19) AS "20pm",
           count(*) FILTER (WHERE counted AND hour(ts) = 20) AS "21pm",
           count(*) FILTER (WHERE counted AND hour(ts) = 21) AS "22pm",
           count(*) FILTER (WHERE counted AND hour(ts) = 22) AS "23pm",
           min(ts) AS start_ts, max(ts) AS finish_ts
    FROM daily GROUP BY site, work_date, username
),
figures AS (
    SELECT site, work_date, username AS Name, Figures,
           CASE WHEN username IS NOT NULL THEN
             CASE WHEN (CAST(15 * floor((date_diff('second', start_ts, finish_ts)) / 900) AS BIGINT)) > 0 THEN ((((Figures) * 6000) // (CAST(15 * floor((date_diff('second', start_ts, finish_ts)) / 900) AS BIGINT))) + CASE WHEN 2 * (((Figures) * 6000) % (CAST(15 * floor((date_diff('second', start_ts, finish_ts)) / 900) AS BIGINT))) > (CAST(15 * floor((date_diff('second', start_ts, finish_ts)) / 900) AS BIGINT)) THEN 1 WHEN 2 * (((Figures) * 6000) % (CAST(15 * floor((date_diff('second', start_ts, finish_ts)) / 900) AS BIGINT))) = (CAST(15 * floor((date_diff('second', start_ts, finish_ts)) / 900) AS BIGINT)) THEN (((Figures) * 6000) // (CAST(15 * floor((date_diff('second', start_ts, finish_ts)) / 900) AS BIGINT))) % 2 ELSE 0 END) / 100.0 END
           END AS KPI,
           Picks, Packs, Putaway, Moves, Rcv, "7am", "8am", "9am", "10am", "11am", "12pm", "13pm", "14pm", "15pm", "16pm", "17pm", "18pm", "19pm", "20pm", "21pm", "22pm", "23pm"
    FROM agg WHERE Figures > 0
)
SELECT * FROM figures
