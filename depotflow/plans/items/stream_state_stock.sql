SELECT state_id, count(*) AS n_items FROM {{latest_item_states}} WHERE shk_id >= 1 GROUP BY state_id
