SELECT shk_id, dt, state_id, insert_id, tuple_no, count(*) OVER (PARTITION BY shk_id) AS n_versions
FROM {{buffered_log_ingest}}
QUALIFY row_number() OVER (PARTITION BY shk_id ORDER BY dt DESC, insert_id DESC, tuple_no DESC) = 1
