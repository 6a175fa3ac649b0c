SELECT lostreason_id, state_id_last, count(shk_id) AS qty, max(dt_lost) AS last_lost
FROM lost_items
GROUP BY ALL
