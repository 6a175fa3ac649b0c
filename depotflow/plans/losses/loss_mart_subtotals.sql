SELECT ['reason_state', 'reason', 'state', 'total'][grouping(lostreason_id, state_id_last) + 1]
           AS grain,
       lostreason_id, state_id_last, count(shk_id) AS qty, count(DISTINCT shk_id) AS n_items
FROM lost_items
GROUP BY CUBE (lostreason_id, state_id_last)
