-- The exact metrics of every day and of every hour.
SELECT grain, date_trunc(grain, dt_last) AS period,
       count(shk_id) AS qty_shk,
       count(DISTINCT shk_id) AS uniq_shk_id,
       count(*) FILTER (shk_id < 1) AS qty_null_shk_id,
       count(wbsticker_id) AS qty_wbsticker_id,
       count(DISTINCT wbsticker_id) AS uniq_wbsticker_id,
       count(*) FILTER (wbsticker_id < 1) AS qty_null_wbsticker_id,
       count(employee_id) AS qty_employee_id,
       count(DISTINCT employee_id) AS uniq_employee_id,
       count(*) FILTER (employee_id < 1) AS qty_null_employee_id,
       count(state_id) AS qty_state_id,
       count(DISTINCT state_id) AS uniq_state_id,
       count(*) FILTER (state_id = '') AS qty_none_state_id,
       count(place_cod) AS qty_place_cod,
       count(DISTINCT place_cod) AS uniq_place_cod,
       count(*) FILTER (place_cod < 1) AS qty_null_place_cod,
       count(wh_id) AS qty_wh_id,
       count(DISTINCT wh_id) AS uniq_wh_id,
       count(*) FILTER (wh_id < 1) AS qty_null_wh_id,
       count(tare_id) AS qty_tare_id,
       count(DISTINCT tare_id) AS uniq_tare_id,
       count(*) FILTER (tare_id < 1) AS qty_null_tare_id,
       count(employee_id_writeoff) AS qty_employee_id_writeoff,
       count(DISTINCT employee_id_writeoff) AS uniq_employee_id_writeoff,
       count(*) FILTER (employee_id_writeoff < 1) AS qty_null_employee_id_writeoff,
       count(wh_id_writeoff) AS qty_wh_id_writeoff,
       count(DISTINCT wh_id_writeoff) AS uniq_wh_id_writeoff,
       count(*) FILTER (wh_id_writeoff < 1) AS qty_null_wh_id_writeoff,
       count(*) FILTER (lostreason_id = 0) AS qty_none_lostreason_id,
       count(*) FILTER (employee_name = '') AS qty_none_employee_name,
       count(*) FILTER (place_name = '') AS qty_none_place_name,
       count(*) FILTER (wh_name = '') AS qty_none_wh_name,
       count(*) FILTER (employee_name_writeoff = '') AS qty_none_employee_name_writeoff,
       count(*) FILTER (wh_name_writeoff = '') AS qty_none_wh_name_writeoff
FROM (SELECT *, unnest(['day', 'hour']) AS grain FROM writeoff_records)
GROUP BY grain, period
