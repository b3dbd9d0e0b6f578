WITH runs AS (
  SELECT * FROM (
    SELECT run_key, job_id, source, status, min(start_ms) OVER (PARTITION BY run_key, job_id, source) AS s0,
           row_number() OVER (PARTITION BY run_key, job_id, source ORDER BY written_at DESC, event_id DESC) AS rn
    FROM load_events) WHERE rn = 1),
t AS (SELECT (epoch_us(max(written_at)) // 1000) AS t_ms FROM load_events)
SELECT run_key, job_id, source, s0 AS start_ms, (t_ms - s0) / 3600000.0 AS age_hours
FROM runs, t WHERE status = 'Started' AND t_ms - s0 > 6 * 3600000
