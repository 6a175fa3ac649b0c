WITH days AS (
    SELECT dt_last::DATE AS dt_date, column_name, count(*) AS n_rows,
           count(*) FILTER (is_missing) AS n_missing
    FROM {{profiled_values}}
    GROUP BY ALL
), compared AS (
    SELECT d.*, sum(b.n_rows)::BIGINT AS base_rows, sum(b.n_missing)::BIGINT AS base_missing
    FROM days d
    JOIN days b ON b.column_name = d.column_name AND d.dt_date - b.dt_date BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT * FROM compared
WHERE n_rows >= 5 AND base_rows >= 20
  AND 5 * (n_missing * base_rows - base_missing * n_rows) > n_rows * base_rows
