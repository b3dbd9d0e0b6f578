SELECT event_id,
       regexp_replace(strftime(written_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g'), '(:00)?\.000$', '') AS written_text
FROM load_events
