SELECT shk_id, 'not_written_off' AS status, count(*) AS n_records,
       min(dt_lost) AS first_dt, max(dt_lost) AS last_dt
FROM lost_items ANTI JOIN writeoff_records USING (shk_id)
WHERE shk_id >= 1 GROUP BY shk_id
UNION ALL
SELECT shk_id, 'no_declared_loss', count(*), min(dt_writeoff), max(dt_writeoff)
FROM writeoff_records ANTI JOIN lost_items USING (shk_id)
WHERE shk_id >= 1 GROUP BY shk_id
