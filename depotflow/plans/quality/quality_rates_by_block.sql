SELECT wh_id, column_name, count(*) AS n_rows, count(*) FILTER (is_sentinel IS NULL) AS n_null,
       count(*) FILTER (is_sentinel) AS n_sentinel, avg(is_missing::INTEGER) AS missing_rate
FROM {{profiled_values}}
GROUP BY ALL
