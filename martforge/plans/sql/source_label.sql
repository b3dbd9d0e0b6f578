SELECT source_name, source_name || '(' || object_name || ')' AS label FROM feed_sources
