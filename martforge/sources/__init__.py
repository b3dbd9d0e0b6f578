"""Readers: drop-folder text, pipe-delimited CSV, JDBC ranges, staged snapshots, warehouse tables."""
