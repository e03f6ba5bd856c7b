SELECT rule_name, count(*) AS record_count, count(*) FILTER (len(rules) = 1) AS sole_count,
       count(DISTINCT run_id) AS run_count,
       count(*) / (SELECT count(*) FROM rejected_events) AS record_share,
       min(rejected_at) AS first_rejected_at, max(rejected_at) AS last_rejected_at
FROM (
    SELECT *, unnest(rules) AS rule_name
    FROM (SELECT *, list_distinct(regexp_extract_all(reason, '[^;]+')) AS rules FROM rejected_events)
)
GROUP BY rule_name
