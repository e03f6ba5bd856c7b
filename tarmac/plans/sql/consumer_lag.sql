SELECT topic, partition_no, max(offset_no) + 1 AS end_offset, landed_offset,
       count(DISTINCT offset_no) FILTER (landed_offset IS NULL OR offset_no >= landed_offset)
           AS lag_records,
       min(timestamp_ms) FILTER (
           timestamp_ms >= 0 AND (landed_offset IS NULL OR offset_no >= landed_offset))
           AS oldest_waiting_ms
FROM broker_records
FULL JOIN (
    SELECT topic, partition_no, max(offset_no) + 1 AS landed_offset FROM raw_envelopes GROUP BY ALL
) USING (topic, partition_no)
GROUP BY topic, partition_no, landed_offset
