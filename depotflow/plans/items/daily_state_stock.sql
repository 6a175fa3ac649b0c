WITH scans AS (
    SELECT seq, shk_id, dt, state_id, 0 AS source FROM stored_item_states
    UNION ALL
    SELECT seq, shk_id, dt, state_id, 1 FROM item_state_log
), days AS (
    SELECT DATE '2024-06-01' + n::INTEGER AS dt_date FROM range(30) t(n)
), closing AS (
    SELECT dt_date, state_id
    FROM days JOIN scans ON dt < dt_date + 1
    WHERE shk_id >= 1
    QUALIFY row_number() OVER (
        PARTITION BY dt_date, shk_id ORDER BY dt DESC, source DESC, seq DESC
    ) = 1
)
SELECT dt_date, state_id, count(*) AS n_items FROM closing GROUP BY ALL
