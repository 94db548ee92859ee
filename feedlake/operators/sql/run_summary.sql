-- Per run ID across its requested sources: overall status, failed sources and four totals.
WITH events AS (SELECT DISTINCT ON (event_id) * FROM stage_events),
metrics AS (
    SELECT source, pipeline_run_id,
           CASE WHEN arg_max(status, event_id) <> 'running' THEN arg_max(status, event_id)
                WHEN arg_max(status, CASE WHEN status <> 'running' THEN event_id END) = 'succeeded' THEN 'succeeded'
                ELSE 'running' END AS status,
           CAST(arg_max({'v': json_extract_string(fields, '$.requests_made')}, CASE WHEN json_exists(fields, '$.requests_made') THEN event_id END).v AS BIGINT) AS requests_made,
           CAST(arg_max({'v': json_extract_string(fields, '$.records_received')}, CASE WHEN json_exists(fields, '$.records_received') THEN event_id END).v AS BIGINT) AS records_received,
           CAST(arg_max({'v': json_extract_string(fields, '$.records_written')}, CASE WHEN json_exists(fields, '$.records_written') THEN event_id END).v AS BIGINT) AS records_written,
           CAST(arg_max({'v': json_extract_string(fields, '$.bytes_written')}, CASE WHEN json_exists(fields, '$.bytes_written') THEN event_id END).v AS BIGINT) AS bytes_written
    FROM events GROUP BY ALL
),
members AS (
    SELECT pipeline_run_id, source, min(ingestion_date) AS ingestion_date FROM run_requests GROUP BY ALL
),
joined AS (
    SELECT mb.pipeline_run_id, mb.source, mb.ingestion_date, coalesce(m.status, 'not_started') AS status,
           m.requests_made, m.records_received, m.records_written, m.bytes_written
    FROM members mb LEFT JOIN metrics m USING (source, pipeline_run_id)
)
SELECT pipeline_run_id, min(ingestion_date) AS ingestion_date,
       CASE WHEN count(*) FILTER (WHERE status = 'succeeded') = count(*) THEN 'succeeded'
            WHEN count(*) FILTER (WHERE status = 'succeeded') = 0 THEN 'failed'
            ELSE 'partially_failed' END AS status,
       count(*) AS sources,
       coalesce(list_sort(list(source) FILTER (WHERE status <> 'succeeded')), CAST([] AS VARCHAR[])) AS failed_sources,
       map_from_entries(list((source, status))) AS source_statuses,
       CAST(sum(coalesce(requests_made, 0)) AS BIGINT) AS requests_made,
       CAST(sum(coalesce(records_received, 0)) AS BIGINT) AS records_received,
       CAST(sum(coalesce(records_written, 0)) AS BIGINT) AS records_written,
       CAST(sum(coalesce(bytes_written, 0)) AS BIGINT) AS bytes_written
FROM joined GROUP BY pipeline_run_id
