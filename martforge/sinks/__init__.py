"""Writers: staged snapshots, warehouse tables, single-file exports, the audit log."""
