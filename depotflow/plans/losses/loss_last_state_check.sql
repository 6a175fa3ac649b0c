WITH claims AS (
    SELECT DISTINCT shk_id, dt_lost, state_id_last FROM lost_items
    WHERE shk_id >= 1 AND dt_lost IS NOT NULL
)
SELECT c.*, l.dt AS log_dt, l.state_id AS log_state_id,
       CASE WHEN l.dt IS NULL THEN 'no_scan'
            WHEN l.state_id = c.state_id_last THEN 'agrees'
            ELSE 'differs' END AS status
FROM claims c LEFT JOIN item_state_log l ON l.shk_id = c.shk_id AND l.dt <= c.dt_lost
QUALIFY row_number() OVER (
    PARTITION BY c.shk_id, dt_lost, state_id_last ORDER BY l.dt DESC, l.seq DESC
) = 1
