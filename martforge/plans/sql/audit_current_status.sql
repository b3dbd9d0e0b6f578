SELECT run_key, job_id, source, start_ms, status, last_written_at, n_events
FROM (SELECT run_key, job_id, source, status,
             min(start_ms) OVER p AS start_ms,
             max(written_at) OVER p AS last_written_at,
             count(*) OVER p AS n_events,
             row_number() OVER (PARTITION BY run_key, job_id, source ORDER BY written_at DESC, event_id DESC) AS rn
      FROM load_events
      WINDOW p AS (PARTITION BY run_key, job_id, source))
WHERE rn = 1
