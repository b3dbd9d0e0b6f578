SELECT run_key, job_id, source_label, n_records, duration, written_at FROM load_stats
