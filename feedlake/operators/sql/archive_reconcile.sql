-- Each run's effective try: archived responses against the accepted requests of its attempt log.
WITH distinct_responses AS (
    SELECT DISTINCT ON (source, pipeline_run_id, try_number, seq) * FROM responses
),
effective AS (
    SELECT * FROM (
        SELECT *, max(try_number) OVER (PARTITION BY source, pipeline_run_id) AS effective_try
        FROM distinct_responses
    ) WHERE try_number = effective_try
),
per_try AS (
    SELECT source, pipeline_run_id, try_number,
           count(*) AS responses,
           count(*) FILTER (WHERE status <> 200) AS non_200,
           count(*) FILTER (WHERE sha256(body) <> body_sha256) AS mismatch
    FROM effective GROUP BY ALL
),
final_attempts AS (
    SELECT source, pipeline_run_id, try_number, seq, arg_max({'s': status}, attempt).s AS final_status
    FROM attempts GROUP BY ALL
),
accepted AS (
    SELECT source, pipeline_run_id, try_number, count(*) FILTER (WHERE final_status IN (200, 304)) AS expected
    FROM final_attempts GROUP BY ALL
),
joined AS (
    SELECT p.*, coalesce(a.expected, 0) AS expected
    FROM per_try p LEFT JOIN accepted a USING (source, pipeline_run_id, try_number)
),
coded AS (
    SELECT *,
           list_sort(list_filter([
               CASE WHEN responses <> expected THEN 'archive_count_mismatch' END,
               CASE WHEN responses = expected AND non_200 > 0 THEN 'http_status' END,
               CASE WHEN responses = expected AND mismatch > 0 THEN 'checksum_mismatch' END
           ], lambda x: x IS NOT NULL)) AS errors
    FROM joined
)
SELECT source, pipeline_run_id, try_number, responses, expected,
       CASE WHEN responses = expected THEN non_200 END AS non_200,
       CASE WHEN responses = expected THEN mismatch END AS checksum_mismatch,
       errors, len(errors) = 0 AS ok
FROM coded
