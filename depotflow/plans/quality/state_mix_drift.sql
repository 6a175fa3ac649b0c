WITH counts AS (
    SELECT dt_last::DATE AS day, state_id, count(*) AS n FROM writeoff_records GROUP BY ALL
), states AS (
    SELECT dt_date, state_id,
           sum(if(day = dt_date, n, 0)) AS n, sum(if(day < dt_date, n, 0)) AS base
    FROM (SELECT DISTINCT day AS dt_date FROM counts)
    JOIN counts ON dt_date - day BETWEEN 0 AND 7
    GROUP BY dt_date, state_id
), shares AS (
    SELECT *, abs(n / sum(n) OVER in_day - base / nullif(sum(base) OVER in_day, 0)) AS gap
    FROM states
    WINDOW in_day AS (PARTITION BY dt_date)
)
SELECT dt_date, sum(n)::BIGINT AS n_rows, sum(base)::BIGINT AS base_rows, sum(gap) / 2 AS distance,
       count(*) FILTER (base = 0) AS n_new_states
FROM shares
GROUP BY dt_date
