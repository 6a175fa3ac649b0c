SELECT shk_id, seq, dt, state_id, count(*) OVER (PARTITION BY shk_id) AS n_versions
FROM item_state_log
QUALIFY row_number() OVER (PARTITION BY shk_id ORDER BY dt DESC, seq DESC) = 1
