WITH runs AS (
  SELECT run_key, job_id, source, min(start_ms) AS start_ms, epoch_ms(max(written_at)) AS end_ms
  FROM load_events WHERE source IS NOT NULL GROUP BY run_key, job_id, source
),
placed AS (
  SELECT *, row_number() OVER (ORDER BY start_ms, run_key, source, job_id NULLS FIRST) AS place
  FROM runs WHERE end_ms > start_ms
)
SELECT a.run_key AS a_run_key, a.job_id AS a_job_id, a.source AS a_source,
       b.run_key AS b_run_key, b.job_id AS b_job_id, b.source AS b_source,
       least(a.end_ms, b.end_ms) - b.start_ms AS overlap_ms, a.source = b.source AS same_source
FROM placed a JOIN placed b ON a.place < b.place AND b.start_ms < a.end_ms
