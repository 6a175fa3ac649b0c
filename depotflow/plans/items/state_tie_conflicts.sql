SELECT * FROM (
    SELECT shk_id, dt, count(*) AS n_rows, count(DISTINCT state_id) AS n_states,
           arg_min(state_id, seq) AS first_state, arg_max(state_id, seq) AS winning_state,
           dt = max(dt) OVER (PARTITION BY shk_id) AS is_current
    FROM item_state_log
    GROUP BY shk_id, dt
)
WHERE n_states > 1
