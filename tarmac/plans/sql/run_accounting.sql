-- uses: record_disposition
SELECT run_id, producer_count, count(raw_key) AS raw_count,
       count(*) FILTER (disposition = 'kept') AS valid_count,
       count(*) FILTER (disposition LIKE 'duplicate%') AS duplicate_count,
       count(*) FILTER (disposition = 'rejected') AS rejected_count,
       count(raw_key) = producer_count AS matches_producer
FROM run_manifests LEFT JOIN record_disposition USING (run_id)
GROUP BY run_id, producer_count
