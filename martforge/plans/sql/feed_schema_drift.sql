WITH files AS (
  SELECT file_name, regexp_replace(line, '\r$', '') AS header,
         strptime(regexp_extract(file_name, '([0-9]{8})', 1), '%Y%m%d')::DATE AS file_date
  FROM online_txn_lines WHERE line_no = 1)
SELECT header, CAST(len(string_split(header, '|')) AS INT) AS n_columns,
       min(file_date) AS first_file_date, max(file_date) AS last_file_date, count(*) AS n_files
FROM files GROUP BY header
