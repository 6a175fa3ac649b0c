SELECT shk_id, dt, state_id FROM item_state_log WHERE inserted_at >= '2024-06-15'
