-- The runs of each item: longest stretches of consecutive scans in one state.
WITH marked AS (
    SELECT *, state_id IS DISTINCT FROM lag(state_id) OVER (PARTITION BY shk_id ORDER BY dt, seq)
              AS starts_run
    FROM item_state_log
), numbered AS (
    SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY shk_id ORDER BY dt, seq) AS run_no
    FROM marked
)
SELECT shk_id, run_no, state_id, min(dt) AS valid_from,
       lead(min(dt)) OVER (PARTITION BY shk_id ORDER BY run_no) AS valid_to,
       count(*) AS n_scans
FROM numbered
GROUP BY shk_id, run_no, state_id
