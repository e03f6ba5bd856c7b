SELECT source_run_id, flight_number, flight_date, count(*) AS flight_count,
       list(flight_id ORDER BY flight_id) AS flight_ids
FROM flights
GROUP BY ALL
HAVING count(*) > 1
