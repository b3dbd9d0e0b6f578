SELECT *, DATE '2024-01-31' AS ins_ts FROM store_txn
