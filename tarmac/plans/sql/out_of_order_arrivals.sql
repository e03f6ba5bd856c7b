-- uses: event_parse
WITH arrivals AS (
    SELECT * FROM raw_envelopes JOIN event_parse USING (raw_key)
    QUALIFY row_number() OVER (PARTITION BY topic, partition_no, offset_no ORDER BY raw_key) = 1
)
SELECT flight_id, count(*) AS record_count, count(*) FILTER (lateness > 0) AS late_count,
       greatest(max(lateness), 0) AS max_lateness_us
FROM (
    SELECT flight_id,
           max(epoch_us(event_at)) OVER (PARTITION BY flight_id, topic, partition_no ORDER BY offset_no)
               - epoch_us(event_at) AS lateness
    FROM arrivals
    WHERE flight_id IS NOT NULL AND event_at IS NOT NULL
)
GROUP BY flight_id
