SELECT count(shk_id) AS qty, lostreason_id, state_id_last FROM lost_items GROUP BY ALL
