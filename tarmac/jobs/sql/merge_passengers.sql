WITH staged AS (
    SELECT * FROM (SELECT DISTINCT stage_id, passenger.* FROM staged_rows)
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY stage_id, pax_id) = 1
), on_first_flight AS (
    SELECT * FROM (SELECT * FROM staged UNION ALL BY NAME SELECT * FROM passengers)
    QUALIFY flight_id = first_value(flight_id) OVER (PARTITION BY pax_id ORDER BY stage_id NULLS FIRST)
)
SELECT pax_id, flight_id, min(checkin_time) AS checkin_time FROM on_first_flight GROUP BY ALL
