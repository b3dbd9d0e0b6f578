SELECT * FROM store_txn WHERE updated_at > TIMESTAMPTZ '2024-06-30 00:00:00+00'
