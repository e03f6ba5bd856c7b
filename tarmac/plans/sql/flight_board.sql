-- uses: latest_delays
SELECT f.*, (SELECT count(*) FROM passengers p WHERE p.flight_id = f.flight_id) AS passenger_count,
       delay_min, delay_reason,
       row_number() OVER (PARTITION BY source_run_id ORDER BY flight_number, f.flight_id) AS board_position
FROM flights f LEFT JOIN latest_delays USING (flight_id)
