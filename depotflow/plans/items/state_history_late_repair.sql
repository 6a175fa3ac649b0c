WITH scans AS (
    SELECT 'old' AS side, * FROM item_state_log WHERE inserted_at < '2024-07-09'
    UNION ALL
    SELECT 'new', * FROM item_state_log
), first_scans AS (
    SELECT * FROM scans
    QUALIFY state_id IS DISTINCT FROM
            lag(state_id) OVER (PARTITION BY side, shk_id ORDER BY dt, seq)
), runs AS (
    SELECT side, seq AS start_seq, shk_id, state_id, dt AS valid_from,
           lead(dt) OVER (PARTITION BY side, shk_id ORDER BY dt, seq) AS valid_to
    FROM first_scans
)
SELECT start_seq,
       CASE WHEN o.side IS NULL THEN 'inserted'
            WHEN n.side IS NULL THEN 'deleted'
            ELSE 'updated' END AS change,
       shk_id, state_id, valid_from,
       if(n.side IS NULL, o.valid_to, n.valid_to) AS valid_to
FROM (SELECT * FROM runs WHERE side = 'old') o
FULL JOIN (SELECT * FROM runs WHERE side = 'new') n USING (start_seq, shk_id, state_id, valid_from)
WHERE o.side IS NULL OR n.side IS NULL OR o.valid_to IS DISTINCT FROM n.valid_to
