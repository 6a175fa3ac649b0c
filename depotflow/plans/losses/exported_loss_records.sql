-- json_record_export without its chunk ids.
SELECT shk_id, lostreason_id, state_id_last, strftime(dt_lost, '%Y-%m-%dT%H:%M:%S') AS dt_lost
FROM lost_items
