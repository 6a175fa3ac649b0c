WITH counts AS (
    SELECT load_id, dense_rank() OVER (ORDER BY load_id) AS load_no, lostreason_id, state_id_last,
           max(qty) AS qty
    FROM loss_mart_loads
    GROUP BY load_id, lostreason_id, state_id_last
), compared AS (
    SELECT load_no, lostreason_id, state_id_last, max(old_qty) AS old_qty, max(new_qty) AS new_qty
    FROM (
        SELECT load_no, lostreason_id, state_id_last, NULL AS old_qty, qty AS new_qty FROM counts
        UNION ALL
        SELECT load_no + 1, lostreason_id, state_id_last, qty, NULL FROM counts
    )
    GROUP BY ALL
)
SELECT load_id, lostreason_id, state_id_last,
       CASE WHEN old_qty IS NULL THEN 'added'
            WHEN new_qty IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       old_qty, new_qty
FROM compared JOIN (SELECT DISTINCT load_no, load_id FROM counts) USING (load_no)
WHERE old_qty IS DISTINCT FROM new_qty
