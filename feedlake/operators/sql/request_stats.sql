-- Per try: attempts, retries, received bytes and a status (or exception) histogram.
WITH keyed AS (
    SELECT source, pipeline_run_id, try_number, attempt, body_bytes,
           coalesce(CAST(status AS VARCHAR), error_type, 'unknown') AS k
    FROM attempts
),
hist AS (
    SELECT source, pipeline_run_id, try_number, k, count(*) AS n
    FROM keyed GROUP BY ALL
)
SELECT t.source, t.pipeline_run_id, t.try_number,
       t.requests_made, t.retries, t.bytes_received,
       h.status_counts
FROM (
    SELECT source, pipeline_run_id, try_number,
           count(*) AS requests_made,
           count(*) FILTER (WHERE attempt > 1) AS retries,
           CAST(sum(coalesce(body_bytes, 0)) AS BIGINT) AS bytes_received
    FROM keyed GROUP BY ALL
) t
JOIN (
    SELECT source, pipeline_run_id, try_number, map_from_entries(list((k, n) ORDER BY k)) AS status_counts
    FROM hist GROUP BY ALL
) h USING (source, pipeline_run_id, try_number)
