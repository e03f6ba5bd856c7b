-- uses: ledger_manifests
SELECT *, coalesce(flight_count = expected_flights AND delay_count = expected_delays
           AND passenger_count = expected_passengers, false) AS counts_match
FROM (
    SELECT run_id,
           (SELECT count(*) FROM flights WHERE source_run_id = run_id) AS flight_count,
           (SELECT count(*) FROM delays JOIN flights USING (flight_id)
            WHERE source_run_id = run_id) AS delay_count,
           (SELECT count(*) FROM passengers JOIN flights USING (flight_id)
            WHERE source_run_id = run_id) AS passenger_count,
           expected_flights, expected_delays, expected_passengers
    FROM ledger_manifests
)
