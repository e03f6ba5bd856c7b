WITH staged AS (
    SELECT * FROM (SELECT DISTINCT stage_id, delay.* FROM staged_rows)
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY stage_id, flight_id, occurred_at) = 1
)
SELECT first(delay_id ORDER BY stage_id NULLS FIRST) AS delay_id, flight_id,
       last(delay_min ORDER BY stage_id NULLS FIRST) AS delay_min,
       last(reason ORDER BY stage_id NULLS FIRST) AS reason, occurred_at
FROM (SELECT * FROM staged UNION ALL BY NAME SELECT * FROM delays)
GROUP BY flight_id, occurred_at
