SELECT time_bucket(INTERVAL 6 HOUR, dt_last) - to_hours(hours_back) AS window_start,
       count(*) AS n_rows,
       count(*) FILTER (coalesce(shk_id, 0) < 1) AS n_no_item,
       count(*) FILTER (coalesce(employee_id, 0) < 1) AS n_no_employee,
       count(*) FILTER (coalesce(place_cod, 0) < 1) AS n_no_place,
       count(*) FILTER (coalesce(tare_id, 0) < 1) AS n_no_tare,
       count(*) FILTER (coalesce(state_id, '') = '') AS n_no_state,
       count(*) FILTER (coalesce(lostreason_id, 0) = 0) AS n_no_reason
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM writeoff_records)
WHERE dt_last IS NOT NULL
GROUP BY window_start
