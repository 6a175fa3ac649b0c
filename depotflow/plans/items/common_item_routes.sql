WITH routes AS (
    SELECT shk_id, string_agg(state_id, '>' ORDER BY run_no) AS route
    FROM {{item_state_history}}
    WHERE shk_id >= 1
    GROUP BY shk_id
)
SELECT route, count(*) AS n_items,
       count(*) FILTER (shk_id IN (SELECT shk_id FROM lost_items)) AS n_lost
FROM routes
GROUP BY route
HAVING count(*) >= 5
