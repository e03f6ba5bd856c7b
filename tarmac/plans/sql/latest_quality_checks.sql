SELECT *,
       coalesce(nullif(regexp_replace(test_name, '(?s)^.*::', ''), ''), test_name) AS short_name,
       CASE short_name WHEN 'row_counts' THEN 'Relational row counts'
                       WHEN 'no_orphans' THEN 'No orphan records'
                       WHEN 'event_accounting' THEN 'Balanced event accounting'
                       WHEN 'replay_unchanged' THEN 'Replay safety'
                       ELSE replace(short_name, '_', ' ') END AS title
FROM quality_reports
WHERE validation_id IN (
    SELECT validation_id FROM quality_reports
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY checked_at DESC, report_id DESC) = 1
)
