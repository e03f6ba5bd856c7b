WITH staged AS (
    SELECT *
    FROM (SELECT stage_id, rejection.*, min(staged_at) AS rejected_at FROM staged_rows GROUP BY ALL)
    WHERE COLUMNS(* EXCLUDE (payload)) IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY stage_id, rejection_id) = 1
)
SELECT rejection_id, run_id, raw_key,
       first_value(reason) OVER (PARTITION BY rejection_id ORDER BY stage_id DESC NULLS LAST) AS reason,
       payload, rejected_at
FROM (SELECT * FROM staged UNION ALL BY NAME SELECT * FROM rejected_events)
QUALIFY row_number() OVER (PARTITION BY rejection_id ORDER BY stage_id NULLS FIRST) = 1
