WITH first_losses AS (
    SELECT * FROM lost_items
    QUALIFY row_number() OVER (
        PARTITION BY shk_id
        ORDER BY dt_lost NULLS LAST, lostreason_id NULLS LAST, state_id_last NULLS LAST
    ) = 1
)
SELECT seq, s.shk_id, l.shk_id IS NOT NULL AS matched,
       if(matched, dt_lost, TIMESTAMP '1970-01-01') AS dt_lost,
       if(matched, lostreason_id, 0) AS lostreason_id,
       if(matched, state_id_last, '') AS state_id_last
FROM item_state_log s LEFT JOIN first_losses l ON l.shk_id = s.shk_id
