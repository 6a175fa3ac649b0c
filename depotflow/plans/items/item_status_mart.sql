WITH losses AS (
    SELECT shk_id, max(dt_lost) AS last_lost FROM lost_items GROUP BY shk_id
), writeoffs AS (
    SELECT shk_id, max(dt_writeoff) AS last_writeoff FROM writeoff_records GROUP BY shk_id
), tares AS (
    SELECT shk_id, count(DISTINCT tare_id) FILTER (tare_id >= 1) AS n
    FROM item_tares
    GROUP BY shk_id
)
SELECT shk_id, dt AS last_dt, state_id, last_lost, last_writeoff, coalesce(n, 0) AS n_tares,
       last_lost IS NOT NULL AND (dt IS NULL OR dt <= last_lost) AS still_lost
FROM {{latest_item_states}} states
FULL JOIN losses USING (shk_id)
FULL JOIN writeoffs USING (shk_id)
FULL JOIN tares USING (shk_id)
WHERE shk_id >= 1
