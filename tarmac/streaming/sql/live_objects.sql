-- uses: raw_landing_stream
SELECT *,
       CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS document
FROM raw_landing_stream
