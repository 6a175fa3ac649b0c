-- The rows that lost_item_screen chooses from.
SELECT shk_id, count(*) AS n_scans, max(dt) AS last_dt
FROM item_state_log
WHERE shk_id >= 1
GROUP BY shk_id
