-- loss_mart_refresh_and_sync without its run time.
SELECT coalesce(fact_qty, mart_qty) AS qty, lostreason_id, state_id_last
FROM {{loss_mart_reconciliation}}
