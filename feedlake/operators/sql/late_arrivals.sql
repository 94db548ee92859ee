-- Responses of committed runs that landed after the run's commit.
WITH landed AS (
    SELECT source, pipeline_run_id, try_number, seq, min(landed_at) AS landed_at
    FROM responses GROUP BY ALL
)
SELECT l.source, l.pipeline_run_id, l.try_number, l.seq, l.landed_at, m.committed_at,
       CAST(floor((epoch_us(l.landed_at) - epoch_us(m.committed_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM landed l
JOIN run_manifests m USING (source, pipeline_run_id, try_number)
WHERE l.landed_at > m.committed_at
