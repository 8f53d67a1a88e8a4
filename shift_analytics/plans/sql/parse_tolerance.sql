SELECT request_id, CASE WHEN tolerance IS NULL THEN 600
                WHEN regexp_full_match(trim(tolerance), '\d+:[0-5]\d:[0-5]\d')
                THEN TRY_CAST(split_part(trim(tolerance), ':', 1) AS BIGINT) * 3600
                     + CAST(split_part(trim(tolerance), ':', 2) AS BIGINT) * 60
                     + CAST(split_part(trim(tolerance), ':', 3) AS BIGINT)
           END AS tolerance_s FROM report_requests
