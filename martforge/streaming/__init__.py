"""Structured Streaming jobs: drop-folder ingestion, hourly store revenue, live run status,
failure alerts and registration upserts. Progress lives in each query's checkpoint folder,
so a restarted query resumes without losing or repeating input."""
