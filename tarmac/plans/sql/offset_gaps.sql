SELECT topic, partition_no, previous + 1 AS gap_start, offset_no - 1 AS gap_end,
       offset_no - previous - 1 AS missing_count
FROM (
    SELECT topic, partition_no, offset_no,
           lag(offset_no) OVER (PARTITION BY topic, partition_no ORDER BY offset_no) AS previous
    FROM raw_envelopes
)
WHERE offset_no - previous > 1
