WITH contents AS (
    SELECT tare_id, state_id, shk_id IN (SELECT shk_id FROM lost_items) AS is_lost,
           count(state_id) OVER (PARTITION BY tare_id, state_id) AS n_alike
    FROM (SELECT DISTINCT * FROM item_tares WHERE shk_id >= 1 AND tare_id >= 1) pairs
    LEFT JOIN {{latest_item_states}} states USING (shk_id)
)
SELECT tare_id, count(*) AS n_items, count(*) FILTER (state_id IS NULL) AS n_unscanned,
       count(*) FILTER (is_lost) AS n_lost, count(DISTINCT state_id) AS n_states,
       first(state_id ORDER BY n_alike DESC, state_id) AS main_state
FROM contents
GROUP BY tare_id
