WITH paired AS (
    SELECT shk_id, s.dt AS stored_dt, s.state_id AS stored_state,
           l.dt AS log_dt, l.state_id AS log_state,
           CASE WHEN s.dt IS NULL THEN 'inserted'
                WHEN l.dt IS NULL THEN 'untouched'
                WHEN l.dt >= s.dt THEN 'updated'
                ELSE 'kept' END AS action
    FROM {{stored_current_states}} s
    FULL JOIN {{latest_item_states}} l USING (shk_id)
)
SELECT shk_id,
       if(action IN ('inserted', 'updated'), log_dt, stored_dt) AS dt,
       if(action IN ('inserted', 'updated'), log_state, stored_state) AS state_id,
       action
FROM paired
