WITH past AS (
    SELECT * FROM item_state_log WHERE dt <= '2024-06-13 16:00:00'
), really AS (
    SELECT * FROM past
    QUALIFY row_number() OVER (PARTITION BY shk_id ORDER BY dt DESC, seq DESC) = 1
), known AS (
    SELECT * FROM past WHERE inserted_at <= '2024-06-13 16:00:00'
    QUALIFY row_number() OVER (PARTITION BY shk_id ORDER BY dt DESC, seq DESC) = 1
)
SELECT shk_id, r.dt, r.state_id, k.dt AS known_dt, k.state_id AS known_state_id,
       k.state_id IS DISTINCT FROM r.state_id AS revised
FROM really r LEFT JOIN known k USING (shk_id)
