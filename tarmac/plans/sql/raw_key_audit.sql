SELECT e.raw_key, expected_key,
       CASE WHEN r.raw_key IS NULL THEN 'misplaced'
            WHEN r.payload IS NOT DISTINCT FROM e.payload
             AND r.payload_base64 IS NOT DISTINCT FROM e.payload_base64 THEN 'redundant'
            ELSE 'conflicting' END AS verdict
FROM (
    SELECT *, printf('raw/date=%s/topic=%s/partition=%d/offset=%020d.json',
                     strftime(make_timestamp(greatest(kafka_timestamp_ms, 0) * 1000), '%Y-%m-%d'),
                     topic, partition_no, offset_no) AS expected_key
    FROM raw_envelopes
) e
LEFT JOIN raw_envelopes r ON r.raw_key = expected_key
WHERE e.raw_key <> expected_key
