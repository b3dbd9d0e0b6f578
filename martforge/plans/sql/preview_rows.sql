SELECT * FROM store_txn ORDER BY app_transaction_id LIMIT 20
