-- Distinct run IDs of one source and date that share a storage slug.
WITH runs AS (
    SELECT DISTINCT source, ingestion_date, pipeline_run_id FROM (
        SELECT source, ingestion_date, pipeline_run_id FROM run_requests
        UNION ALL
        SELECT source, ingestion_date, pipeline_run_id FROM responses
    )
),
slugged AS (
    SELECT *, coalesce(nullif(regexp_replace(regexp_replace(pipeline_run_id, '[^A-Za-z0-9._-]+', '_', 'g'),
                                             '^_+|_+$', '', 'g'), ''), 'run') AS slug
    FROM runs
)
SELECT source, ingestion_date, slug, count(*) AS runs, list(pipeline_run_id ORDER BY pipeline_run_id) AS run_ids
FROM slugged GROUP BY ALL HAVING count(*) >= 2
