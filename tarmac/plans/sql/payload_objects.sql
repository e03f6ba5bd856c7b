-- Each envelope with its payload as a JSON document, or null if that is not an object.
SELECT *,
       CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS document
FROM raw_envelopes
