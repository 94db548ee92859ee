-- Every failed or retried stage event with its shortened error and outcome.
WITH events AS (SELECT DISTINCT ON (event_id) * FROM stage_events),
failures AS (SELECT * FROM events WHERE status IN ('failed', 'up_for_retry')),
latest AS (SELECT source, max(event_id) AS latest FROM failures WHERE status = 'failed' GROUP BY source)
SELECT f.event_id, f.source, f.pipeline_run_id, f.stage, f.try_number, f.at,
       f.status AS outcome, f.error.type AS error_type, substr(f.error.message, 1, 2000) AS message,
       f.error.retryable AS retryable, f.status = 'failed' AS is_terminal,
       coalesce(f.event_id = l.latest, false) AS latest_for_source
FROM failures f LEFT JOIN latest l USING (source)
