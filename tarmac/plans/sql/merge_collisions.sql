SELECT stage_id, 'flight' AS kind, t.flight_id AS item_id, s.flight.source_run_id AS staged_owner,
       t.source_run_id AS stored_owner
FROM staged_rows s JOIN flights t ON t.flight_id = s.flight.flight_id
WHERE t.source_run_id <> s.flight.source_run_id
UNION
SELECT stage_id, 'booking', t.pax_id, s.passenger.flight_id, t.flight_id
FROM staged_rows s JOIN passengers t ON t.pax_id = s.passenger.pax_id
WHERE t.flight_id <> s.passenger.flight_id
