-- uses: live_validation
SELECT run_id, flight_id,
       CASE WHEN scheduled_dep IS NULL THEN 'unscheduled' WHEN actual_dep IS NULL THEN 'waiting'
           ELSE 'matched' END AS match_state,
       scheduled_dep, actual_dep, (epoch_us(actual_dep) - epoch_us(scheduled_dep)) / 60000000 AS late_min
FROM (
    SELECT run_id, flight_id,
           first(scheduled_at ORDER BY event_at, event_id, raw_key)
               FILTER (event_type = 'flight_scheduled') AS scheduled_dep,
           max(event_at) FILTER (event_type = 'flight_departed') AS actual_dep
    FROM live_validation
    WHERE reasons = '' AND event_type IN ('flight_scheduled', 'flight_departed')
    GROUP BY ALL
)
