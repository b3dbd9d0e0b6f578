SELECT store_code, CAST(txn_ts AT TIME ZONE 'UTC' AS DATE) AS sale_date,
       count(*) FILTER (WHERE txn_status = 'COMPLETED') AS n_sales,
       CAST(coalesce(sum(amount * 100) FILTER (WHERE txn_status = 'COMPLETED'), 0) AS BIGINT) AS gross_cents,
       count(*) FILTER (WHERE txn_status = 'RETURNED') AS n_returns,
       CAST(coalesce(sum(amount * 100) FILTER (WHERE txn_status = 'RETURNED'), 0) AS BIGINT) AS returns_cents,
       count(*) FILTER (WHERE txn_status = 'VOIDED') AS n_voided,
       CAST(coalesce(sum(amount * 100) FILTER (WHERE txn_status IN ('COMPLETED', 'RETURNED')), 0) AS BIGINT) AS net_cents
FROM store_txn GROUP BY 1, 2
