WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS t FROM online_txn_lines)
SELECT file_name,
       strptime(regexp_extract(file_name, '([0-9]{8})', 1), '%Y%m%d')::DATE AS file_date,
       max(CASE WHEN line_no = 1 THEN t END) AS header,
       CAST(len(string_split(max(CASE WHEN line_no = 1 THEN t END), '|')) AS INT) AS n_columns,
       count(*) AS n_lines,
       count(*) FILTER (WHERE line_no > 1 AND t <> '' AND NOT starts_with(t, '####') AND NOT starts_with(t, 'TRAILER|')) AS n_data_lines,
       max(TRY_CAST(CASE WHEN starts_with(t, 'TRAILER|') THEN split_part(t, '|', -1) END AS BIGINT)) AS trailer_count,
       ends_with(file_name, '_resend.psv') AS is_resend
FROM l GROUP BY file_name
