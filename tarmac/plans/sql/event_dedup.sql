-- uses: id_winners
SELECT run_id, event_id, raw_key, event_type, flight_id, flight_number, event_at, origin, dest,
       scheduled_at, delay_min, reason, gate, pax_id
FROM id_winners
WHERE raw_key = key_winner
