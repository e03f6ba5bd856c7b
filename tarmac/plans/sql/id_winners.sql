-- uses: accepted_records
SELECT *,
       first_value(raw_key) OVER (
           PARTITION BY run_id, event_type, flight_id, event_at, pax_id ORDER BY event_id) AS key_winner
FROM accepted_records
WHERE raw_key = id_winner
