-- One row per write-off record and profiled column.
WITH records AS (SELECT *, row_number() OVER () AS record_no FROM writeoff_records)
SELECT record_no, dt_last, wh_id, v.*, coalesce(v.is_sentinel, true) AS is_missing
FROM records, LATERAL (VALUES
    (1, 'shk_id', shk_id < 1),
    (2, 'wbsticker_id', wbsticker_id < 1),
    (3, 'employee_id', employee_id < 1),
    (4, 'employee_name', employee_name = ''),
    (5, 'state_id', state_id = ''),
    (6, 'place_cod', place_cod < 1),
    (7, 'place_name', place_name = ''),
    (8, 'wh_id', wh_id < 1),
    (9, 'wh_name', wh_name = ''),
    (10, 'tare_id', tare_id < 1),
    (11, 'lostreason_id', lostreason_id = 0),
    (12, 'employee_id_writeoff', employee_id_writeoff < 1),
    (13, 'employee_name_writeoff', employee_name_writeoff = ''),
    (14, 'wh_id_writeoff', wh_id_writeoff < 1),
    (15, 'wh_name_writeoff', wh_name_writeoff = '')
) v(column_no, column_name, is_sentinel)
