SELECT *, CAST(dense_rank() OVER (ORDER BY void_rate DESC) AS INT) AS rank_void
FROM (SELECT store_code, count(*) AS n_txn,
             count(*) FILTER (WHERE txn_status = 'RETURNED') AS n_returned,
             count(*) FILTER (WHERE txn_status = 'VOIDED') AS n_voided,
             count(*) FILTER (WHERE txn_status = 'RETURNED') / count(*) AS return_rate,
             count(*) FILTER (WHERE txn_status = 'VOIDED') / count(*) AS void_rate
      FROM store_txn GROUP BY store_code)
