SELECT report_id, validation_id, run_id, test_name, details, checked_at,
       (SELECT min(p.checked_at) FROM quality_reports p
        WHERE p.passed AND p.run_id = f.run_id AND p.test_name = f.test_name
          AND (p.checked_at, p.report_id) > (f.checked_at, f.report_id)) AS resolved_at
FROM quality_reports f
WHERE NOT passed
