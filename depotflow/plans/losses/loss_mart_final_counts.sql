-- Each group's row in the newest load that has it.
SELECT load_id, qty, lostreason_id, state_id_last
FROM loss_mart_loads
QUALIFY row_number() OVER (
    PARTITION BY lostreason_id, state_id_last ORDER BY load_id DESC, qty DESC
) = 1
