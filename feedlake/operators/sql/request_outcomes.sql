-- Every HTTP attempt labelled by outcome, with Retry-After in seconds on 429s.
WITH conditional AS (
    SELECT source, pipeline_run_id, try_number, seq,
           bool_or(len(list_filter(map_keys(request_headers),
                                   lambda k: lower(k) IN ('if-none-match', 'if-modified-since'))) > 0) AS conditional
    FROM responses GROUP BY ALL
),
parsed AS (
    SELECT a.*, c.conditional, trim(a.retry_after) AS ra,
           try_strptime(regexp_replace(trim(a.retry_after), '^[A-Za-z]{3,9},\s*', ''), '%d %b %Y %H:%M:%S GMT') AS ra_date
    FROM attempts a LEFT JOIN conditional c USING (source, pipeline_run_id, try_number, seq)
),
secs AS (
    SELECT *,
           CASE WHEN status = 429 THEN
               CASE WHEN regexp_full_match(ra, '[0-9]+') THEN CAST(ra AS DOUBLE)
                    WHEN ra_date IS NOT NULL THEN greatest(0.0, epoch(ra_date) - epoch(requested_at))
               END
           END AS retry_after_seconds
    FROM parsed
),
labelled AS (
    SELECT *,
           CASE WHEN status = 200 OR (status = 304 AND coalesce(conditional, false)) THEN 'accepted'
                WHEN status = 429 AND retry_after_seconds > 120 THEN 'deferred'
                WHEN status = 429 THEN 'rate_limited'
                WHEN status IN (408, 425) OR status BETWEEN 500 AND 599 THEN 'transient'
                WHEN status IS NULL AND error_type IS NOT NULL THEN 'transient'
                ELSE 'permanent'
           END AS outcome
    FROM secs
)
SELECT attempt_id, source, pipeline_run_id, try_number, seq, attempt, outcome, retry_after_seconds,
       outcome IN ('transient', 'rate_limited', 'deferred') AS retryable
FROM labelled
