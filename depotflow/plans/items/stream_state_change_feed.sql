WITH became_current AS (
    SELECT * FROM item_state_log QUALIFY dt = max(dt) OVER (PARTITION BY shk_id ORDER BY seq)
)
SELECT seq, shk_id, dt, lag(state_id) OVER (PARTITION BY shk_id ORDER BY seq) AS old_state_id,
       state_id
FROM became_current
QUALIFY old_state_id IS DISTINCT FROM state_id
