SELECT coalesce(m.lostreason_id, f.lostreason_id) AS lostreason_id,
       coalesce(m.state_id_last, f.state_id_last) AS state_id_last,
       load_id, m.qty AS mart_qty, f.qty AS fact_qty,
       CASE WHEN m.qty IS NULL THEN 'missing'
            WHEN f.qty IS NULL THEN 'vanished'
            WHEN m.qty = f.qty THEN 'equal'
            ELSE 'different' END AS status
FROM {{loss_mart_final_counts}} m
FULL JOIN {{loss_counts}} f
       ON m.lostreason_id IS NOT DISTINCT FROM f.lostreason_id
      AND m.state_id_last IS NOT DISTINCT FROM f.state_id_last
