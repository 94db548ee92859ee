-- Landed runs with later-stage events but no commit marker.
WITH events AS (SELECT DISTINCT ON (event_id) * FROM stage_events),
landed AS (
    SELECT source, pipeline_run_id, count(*) AS landed_responses
    FROM (SELECT DISTINCT source, pipeline_run_id, try_number, seq FROM responses) GROUP BY ALL
),
later AS (
    SELECT DISTINCT source, pipeline_run_id FROM events WHERE stage IN ('validate', 'load_bronze', 'commit_state')
),
last AS (
    SELECT source, pipeline_run_id,
           arg_max({'stage': stage, 'status': status, 'etype': error.type}, event_id) AS e,
           max(try_number) AS tries
    FROM events GROUP BY ALL
)
SELECT l.source, l.pipeline_run_id, last.e.stage AS last_stage, last.e.status AS last_status,
       last.e.etype AS last_error_type, CAST(last.tries AS INTEGER) AS tries, l.landed_responses
FROM landed l
JOIN later USING (source, pipeline_run_id)
JOIN last USING (source, pipeline_run_id)
WHERE NOT EXISTS (
    SELECT 1 FROM run_manifests m WHERE m.source = l.source AND m.pipeline_run_id = l.pipeline_run_id
)
