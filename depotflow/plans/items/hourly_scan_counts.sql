-- The volume that scan_volume_forecast is measured against.
SELECT date_trunc('hour', dt) AS hour_start, count(*) AS n_actual FROM item_state_log GROUP BY ALL
