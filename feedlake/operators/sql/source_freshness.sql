-- Per configured feed: last commit, runs still waiting for one, and hours since the last commit
-- measured against the newest landing in the responses table.
WITH clock AS (SELECT max(landed_at) AS now FROM responses),
landed AS (SELECT source, pipeline_run_id, max(landed_at) AS landed FROM responses GROUP BY ALL),
committed AS (
    SELECT source, count(*) AS committed_runs,
           arg_max(pipeline_run_id, {'c': committed_at, 'r': pipeline_run_id}) AS last_committed_run_id,
           max(committed_at) AS last_committed_at
    FROM run_manifests GROUP BY ALL
),
waiting AS (
    SELECT l.source, count(*) AS uncommitted_runs, max(l.landed) AS last_landed_at
    FROM landed l
    WHERE NOT EXISTS (SELECT 1 FROM run_manifests m WHERE m.source = l.source AND m.pipeline_run_id = l.pipeline_run_id)
    GROUP BY ALL
)
SELECT s.source, s.enabled,
       coalesce(c.committed_runs, 0) AS committed_runs, c.last_committed_run_id, c.last_committed_at,
       coalesce(w.uncommitted_runs, 0) AS uncommitted_runs, w.last_landed_at,
       round((epoch_us((SELECT now FROM clock)) - epoch_us(c.last_committed_at)) / 3600000000.0, 3) AS hours_since_commit
FROM sources s
LEFT JOIN committed c USING (source)
LEFT JOIN waiting w USING (source)
