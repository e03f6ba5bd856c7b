SELECT DISTINCT
       printf('raw/date=%s/topic=%s/partition=%d/offset=%020d.json',
           strftime(make_timestamp(greatest(timestamp_ms, 0) * 1000), '%Y-%m-%d'),
           topic, partition_no, offset_no) AS raw_key,
       topic, partition_no, offset_no, greatest(timestamp_ms, 0) AS kafka_timestamp_ms,
       try(decode(message_value)) AS payload,
       CASE WHEN payload IS NULL THEN base64(message_value) END AS payload_base64
FROM broker_records
