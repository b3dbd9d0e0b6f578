WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS t FROM online_txn_lines),
f AS (SELECT file_name,
             count(*) FILTER (WHERE line_no > 1 AND t <> '' AND NOT starts_with(t, '####') AND NOT starts_with(t, 'TRAILER|')) AS n_data_lines,
             max(TRY_CAST(CASE WHEN starts_with(t, 'TRAILER|') THEN split_part(t, '|', -1) END AS BIGINT)) AS trailer_count,
             bool_or(starts_with(t, 'TRAILER|')) AS has_trailer
      FROM l GROUP BY file_name)
SELECT file_name, trailer_count, n_data_lines, trailer_count = n_data_lines AS ok FROM f WHERE has_trailer
