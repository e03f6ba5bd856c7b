-- uses: accepted_records
SELECT run_id, event_id, count(*) AS record_count, count(DISTINCT payload_hash) AS payload_count,
       count(DISTINCT (event_type, flight_id, event_at, pax_id)) AS natural_key_count,
       min(id_winner) AS winner_raw_key, min(payload_hash) AS winner_hash
FROM accepted_records
GROUP BY run_id, event_id
HAVING payload_count > 1
