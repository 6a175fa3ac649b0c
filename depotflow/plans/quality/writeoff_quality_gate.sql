SELECT coalesce(nullif(concat_ws(',',
           CASE WHEN dt_last IS NULL OR dt_last = '1970-01-01' THEN 'no_time' END,
           CASE WHEN coalesce(shk_id, 0) < 1 THEN 'no_item' END,
           CASE WHEN coalesce(state_id, '') = '' THEN 'no_state' END,
           CASE WHEN coalesce(wh_id, 0) < 1 THEN 'no_block' END,
           CASE WHEN coalesce(lostreason_id, 0) = 0 THEN 'no_reason' END
       ), ''), 'clean') AS outcome,
       count(*) AS n_rows
FROM writeoff_records
GROUP BY outcome
