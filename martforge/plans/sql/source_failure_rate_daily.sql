WITH runs AS (
  SELECT * FROM (
    SELECT source, status, min(start_ms) OVER (PARTITION BY run_key, job_id, source) AS s0,
           row_number() OVER (PARTITION BY run_key, job_id, source ORDER BY written_at DESC, event_id DESC) AS rn
    FROM load_events) WHERE rn = 1 AND source IS NOT NULL)
SELECT CAST(make_timestamp(s0 * 1000) AS DATE) AS day, source, count(*) AS n_runs,
       count(*) FILTER (WHERE status = 'Failed') AS n_failed,
       count(*) FILTER (WHERE status = 'Started') AS n_stuck,
       count(*) FILTER (WHERE status = 'Failed') / count(*) AS failure_rate
FROM runs GROUP BY 1, 2
