-- uses: live_validation
SELECT to_timestamp(floor(epoch_us(event_at) / 3600000000) * 3600) AS window_start, origin, event_type,
       count(*) AS record_count,
       count(*) FILTER (
           kafka_timestamp_ms > 0 AND kafka_timestamp_ms * 1000 - epoch_us(event_at) > 600000000)
           AS late_count
FROM live_validation
WHERE reasons = ''
GROUP BY ALL
