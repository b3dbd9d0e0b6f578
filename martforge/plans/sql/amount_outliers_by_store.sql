WITH done AS (SELECT * FROM store_txn WHERE txn_status = 'COMPLETED'),
s AS (SELECT store_code, avg(CAST(amount AS DOUBLE)) AS mu, stddev_pop(CAST(amount AS DOUBLE)) AS sigma
      FROM done GROUP BY store_code)
SELECT app_transaction_id, store_code, amount, (CAST(amount AS DOUBLE) - mu) / sigma AS z
FROM done JOIN s USING (store_code)
WHERE sigma > 0 AND abs(CAST(amount AS DOUBLE) - mu) > 4 * sigma
