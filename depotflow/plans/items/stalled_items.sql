WITH latest AS (
    SELECT * FROM item_state_log WHERE shk_id >= 1 AND dt < '2024-07-15'
    QUALIFY row_number() OVER (PARTITION BY shk_id ORDER BY dt DESC, seq DESC) = 1
)
SELECT shk_id, dt AS last_dt, state_id,
       date_diff('second', dt, TIMESTAMP '2024-07-15') // 86400 AS idle_days
FROM latest
WHERE dt < '2024-07-08' AND state_id <> 'DLV'
  AND NOT EXISTS (FROM lost_items l WHERE l.shk_id = latest.shk_id AND l.dt_lost >= latest.dt)
