SELECT l.shk_id, dt_lost, dt AS found_dt, state_id AS found_state_id
FROM (SELECT DISTINCT shk_id, dt_lost FROM lost_items WHERE shk_id >= 1) l
JOIN item_state_log s ON s.shk_id = l.shk_id AND dt > dt_lost AND dt <= dt_lost + INTERVAL 14 DAY
QUALIFY row_number() OVER (PARTITION BY l.shk_id, dt_lost ORDER BY dt, seq) = 1
