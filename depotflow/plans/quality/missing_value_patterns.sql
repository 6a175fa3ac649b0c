WITH patterns AS (
    SELECT dt_last, count(*) FILTER (is_missing)::INTEGER AS n_columns,
           coalesce(string_agg(column_name, ',' ORDER BY column_no) FILTER (is_missing), '')
               AS missing_columns
    FROM {{profiled_values}}
    GROUP BY record_no, dt_last
)
SELECT missing_columns, n_columns, count(*) AS n_rows, min(dt_last) AS first_dt,
       max(dt_last) AS last_dt
FROM patterns
GROUP BY ALL
