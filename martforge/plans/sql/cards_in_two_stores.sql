WITH sales AS (SELECT consumer_id, store_code, txn_ts, app_transaction_id FROM store_txn WHERE consumer_id IS NOT NULL),
clashes AS (
  SELECT DISTINCT a.consumer_id, a.store_code, a.txn_ts, a.app_transaction_id
  FROM sales a JOIN sales b ON a.consumer_id = b.consumer_id AND a.store_code <> b.store_code
   AND b.txn_ts BETWEEN a.txn_ts - INTERVAL 30 MINUTE AND a.txn_ts + INTERVAL 30 MINUTE
)
SELECT consumer_id, (SELECT count(*) FROM sales s WHERE s.consumer_id = c.consumer_id) AS n_txn,
       count(*) AS n_clashes, count(DISTINCT store_code) AS n_stores, min(txn_ts) AS first_at
FROM clashes c GROUP BY consumer_id
