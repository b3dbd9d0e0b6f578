SELECT yr, cents, CAST(rank() OVER (ORDER BY cents DESC) AS BIGINT) AS place
FROM (SELECT CAST(year(txn_ts AT TIME ZONE 'UTC') AS INT) AS yr, CAST(sum(amount * 100) AS BIGINT) AS cents
      FROM store_txn GROUP BY ROLLUP (yr))
