SELECT run_key, count(*) AS n_runs, count(DISTINCT job_id) AS n_jobs,
       list_sort(list_distinct(list(source) FILTER (WHERE source IS NOT NULL))) AS sources
FROM (SELECT DISTINCT run_key, job_id, source FROM load_events)
GROUP BY run_key HAVING count(*) > 1
