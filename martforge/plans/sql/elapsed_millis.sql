WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_key, job_id, source ORDER BY written_at DESC, event_id DESC) AS rn,
         max(CASE WHEN status = 'Succeed' THEN written_at END) OVER (PARTITION BY run_key, job_id, source) AS ok_at,
         min(start_ms) OVER (PARTITION BY run_key, job_id, source) AS start0
  FROM load_events)
SELECT run_key, job_id, source, (epoch_us(ok_at) // 1000) - start0 AS duration_ms
FROM ranked WHERE rn = 1 AND status = 'Succeed'
