WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_key, job_id, source ORDER BY written_at DESC, event_id DESC) AS rn,
         max(CASE WHEN status = 'Succeed' THEN written_at END) OVER (PARTITION BY run_key, job_id, source) AS ok_at,
         min(start_ms) OVER (PARTITION BY run_key, job_id, source) AS start0
  FROM load_events),
e AS (SELECT source, start0, (epoch_us(ok_at) // 1000) - start0 AS ms FROM ranked WHERE rn = 1 AND status = 'Succeed' AND source IS NOT NULL)
SELECT source, CAST(date_trunc('month', make_timestamp(start0 * 1000)) AS DATE) AS month, count(*) AS n_success,
       quantile_cont(ms, 0.5) AS p50_ms, quantile_cont(ms, 0.95) AS p95_ms, max(ms) AS max_ms
FROM e GROUP BY 1, 2
