SELECT DISTINCT shk_id, dt, state_id FROM item_state_log
