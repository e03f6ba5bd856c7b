WITH sent AS (
    SELECT DISTINCT topic, partition_no, offset_no, message_value, true AS on_broker FROM broker_records
), spans AS (
    SELECT topic, partition_no, min(offset_no) AS low, max(offset_no) AS high FROM sent GROUP BY ALL
)
SELECT topic, partition_no, offset_no,
       CASE WHEN count(e.raw_key) = 0 THEN 'missing'
            WHEN count(on_broker) = 0 THEN 'extra'
            WHEN bool_or(CASE WHEN payload IS NULL
                              THEN payload_base64 IS DISTINCT FROM base64(message_value)
                              ELSE encode(payload) IS DISTINCT FROM message_value END)
                THEN 'different' END AS finding,
       count(e.raw_key) AS envelope_count, min(e.raw_key) AS raw_key
FROM sent
FULL JOIN raw_envelopes e USING (topic, partition_no, offset_no)
JOIN spans USING (topic, partition_no)
WHERE offset_no BETWEEN low AND high
GROUP BY topic, partition_no, offset_no
HAVING finding IS NOT NULL
