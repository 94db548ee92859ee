-- Stage events folded into one metrics row per source and run, in event_id order.
WITH events AS (SELECT DISTINCT ON (event_id) * FROM stage_events),
folded AS (
    SELECT source, pipeline_run_id,
           min(ingestion_date) AS ingestion_date,
           arg_max(stage, event_id) AS stage,
           arg_max(try_number, event_id) AS try_number,
           arg_max(status, event_id) AS last_status,
           arg_max(status, CASE WHEN status <> 'running' THEN event_id END) AS last_final,
           arg_min("at", event_id) AS started_at,
           arg_max("at", event_id) AS updated_at,
           count(*) AS events,
           arg_max({'v': json_extract_string(fields, '$.requests_made')}, CASE WHEN json_exists(fields, '$.requests_made') THEN event_id END).v AS requests_made,
           arg_max({'v': json_extract_string(fields, '$.pages_fetched')}, CASE WHEN json_exists(fields, '$.pages_fetched') THEN event_id END).v AS pages_fetched,
           arg_max({'v': json_extract_string(fields, '$.records_received')}, CASE WHEN json_exists(fields, '$.records_received') THEN event_id END).v AS records_received,
           arg_max({'v': json_extract_string(fields, '$.records_written')}, CASE WHEN json_exists(fields, '$.records_written') THEN event_id END).v AS records_written,
           arg_max({'v': json_extract_string(fields, '$.bytes_written')}, CASE WHEN json_exists(fields, '$.bytes_written') THEN event_id END).v AS bytes_written,
           arg_max({'v': json_extract_string(fields, '$.new_records')}, CASE WHEN json_exists(fields, '$.new_records') THEN event_id END).v AS new_records,
           arg_max({'v': json_extract_string(fields, '$.previously_seen_records')}, CASE WHEN json_exists(fields, '$.previously_seen_records') THEN event_id END).v AS previously_seen_records,
           arg_max({'v': json_extract_string(fields, '$.extraction_status')}, CASE WHEN json_exists(fields, '$.extraction_status') THEN event_id END).v AS extraction_status,
           arg_max({'v': json_extract_string(fields, '$.not_modified_reason')}, CASE WHEN json_exists(fields, '$.not_modified_reason') THEN event_id END).v AS not_modified_reason,
           arg_max({'v': json_extract_string(fields, '$.state_commit')}, CASE WHEN json_exists(fields, '$.state_commit') THEN event_id END).v AS state_commit,
           arg_max({'v': json_extract_string(fields, '$.error.type')}, CASE WHEN json_exists(fields, '$.error') THEN event_id END).v AS error_type
    FROM events GROUP BY ALL
),
with_status AS (
    SELECT *,
           CASE WHEN last_status <> 'running' THEN last_status
                WHEN last_final = 'succeeded' THEN 'succeeded'
                ELSE 'running' END AS status
    FROM folded
)
SELECT source, pipeline_run_id, ingestion_date, stage, try_number, status, started_at, updated_at,
       CASE WHEN status IN ('succeeded', 'failed') THEN (epoch_us(updated_at) - epoch_us(started_at)) / 1e6 END AS duration_seconds,
       CAST(requests_made AS BIGINT) AS requests_made, CAST(pages_fetched AS BIGINT) AS pages_fetched,
       CAST(records_received AS BIGINT) AS records_received, CAST(records_written AS BIGINT) AS records_written,
       CAST(bytes_written AS BIGINT) AS bytes_written, CAST(new_records AS BIGINT) AS new_records,
       CAST(previously_seen_records AS BIGINT) AS previously_seen_records,
       extraction_status, not_modified_reason, state_commit, error_type, events
FROM with_status
