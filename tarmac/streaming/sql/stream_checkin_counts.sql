-- uses: live_validation
SELECT flight_id, count(*) AS passenger_count, min(checkin_time) AS first_checkin,
       max(checkin_time) AS last_checkin
FROM (
    SELECT flight_id, pax_id, min(event_at) AS checkin_time
    FROM live_validation
    WHERE reasons = '' AND event_type = 'passenger_checkin'
    GROUP BY ALL
)
GROUP BY flight_id
