-- uses: run_history
SELECT run_id, recency::INTEGER AS recency, created_at, status, error_text
FROM run_history
WHERE recency <= 5
