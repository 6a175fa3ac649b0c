SELECT load_id, qty, lostreason_id, state_id_last FROM loss_mart_loads
UNION ALL
SELECT (SELECT coalesce(max(load_id), 0) + 1 FROM loss_mart_loads), * FROM {{loss_counts}}
