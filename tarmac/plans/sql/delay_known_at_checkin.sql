-- uses: latest_delays
SELECT pax_id, p.flight_id, checkin_time, d.delay_min AS known_delay_min, d.occurred_at AS known_since,
       l.delay_min AS final_delay_min,
       coalesce(l.delay_min, 0)::BIGINT - coalesce(d.delay_min, 0) AS added_min
FROM passengers p
ASOF LEFT JOIN delays d ON d.flight_id = p.flight_id AND p.checkin_time >= d.occurred_at
LEFT JOIN latest_delays l ON l.flight_id = p.flight_id
