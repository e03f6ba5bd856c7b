-- uses: raw_landing_stream
SELECT b.*,
       CASE WHEN l.raw_key IS NULL THEN 'added'
            WHEN l.payload IS NOT DISTINCT FROM b.payload
             AND l.payload_base64 IS NOT DISTINCT FROM b.payload_base64 THEN 'same'
            ELSE 'repaired' END AS change_kind
FROM raw_landing_stream b LEFT JOIN raw_envelopes l ON l.raw_key = b.raw_key
UNION ALL
SELECT * EXCLUDE (ingested_at), 'kept' FROM raw_envelopes ANTI JOIN raw_landing_stream USING (raw_key)
