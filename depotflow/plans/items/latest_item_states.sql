-- Each item's scan with the greatest time; the one inserted last wins a tie.
SELECT shk_id, dt, state_id
FROM item_state_log
QUALIFY row_number() OVER (PARTITION BY shk_id ORDER BY dt DESC, seq DESC) = 1
