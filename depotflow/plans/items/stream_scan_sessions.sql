WITH marked AS (
    SELECT *, dt > lag(dt) OVER (PARTITION BY shk_id ORDER BY dt, seq) + INTERVAL 1800 SECOND
              AS after_pause
    FROM item_state_log
    WHERE shk_id >= 1
), numbered AS (
    SELECT *,
           count(*) FILTER (after_pause) OVER (PARTITION BY shk_id ORDER BY dt, seq) AS session_no
    FROM marked
)
SELECT shk_id, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS n_scans,
       last(state_id ORDER BY dt, seq) AS last_state_id
FROM numbered
GROUP BY shk_id, session_no
