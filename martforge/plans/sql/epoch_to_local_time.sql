SELECT event_id, make_timestamp(start_ms * 1000) AS start_local FROM load_events
