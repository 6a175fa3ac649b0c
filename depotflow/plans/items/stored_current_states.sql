SELECT shk_id, seq, dt, state_id
FROM stored_item_states
QUALIFY row_number() OVER (PARTITION BY shk_id ORDER BY dt DESC, seq DESC) = 1
