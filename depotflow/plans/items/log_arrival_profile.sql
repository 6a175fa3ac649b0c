WITH marked AS (
    SELECT *, seq > min(seq) OVER (PARTITION BY shk_id, dt, state_id) AS repeated,
           dt < max(dt) OVER (PARTITION BY shk_id ORDER BY seq) AS out_of_order
    FROM item_state_log
)
SELECT inserted_at::DATE AS arrival_date, count(*) AS n_rows,
       count(*) FILTER (repeated) AS n_repeated,
       count(*) FILTER (out_of_order) AS n_out_of_order,
       count(*) FILTER (inserted_at > dt + INTERVAL 1 HOUR) AS n_late,
       count(*) FILTER (dt > inserted_at) AS n_future
FROM marked
GROUP BY ALL
