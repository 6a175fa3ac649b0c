WITH visits AS (
    SELECT DISTINCT shk_id, state_id,
           coalesce(shk_id IN (SELECT shk_id FROM lost_items), false) AS is_lost
    FROM item_state_log
    WHERE shk_id >= 1
), overall AS (
    SELECT avg(is_lost::INTEGER) AS rate FROM (SELECT DISTINCT shk_id, is_lost FROM visits)
)
SELECT state_id, count(*) AS n_items, count(*) FILTER (is_lost) AS n_lost,
       n_lost / n_items AS loss_rate, loss_rate / (SELECT nullif(rate, 0) FROM overall) AS lift
FROM visits
GROUP BY state_id
