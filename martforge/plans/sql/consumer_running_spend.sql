SELECT app_transaction_id, consumer_id,
       row_number() OVER w AS seq,
       CAST(sum(CAST(amount * 100 AS BIGINT)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_cents
FROM store_txn
WHERE consumer_id IS NOT NULL AND txn_status IN ('COMPLETED', 'RETURNED')
WINDOW w AS (PARTITION BY consumer_id ORDER BY txn_ts, app_transaction_id)
