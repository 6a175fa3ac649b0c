SELECT window_start, state_id,
       count(*) FILTER (inserted_at < window_start + INTERVAL 2 HOUR) AS n_on_time,
       count(*) FILTER (inserted_at >= window_start + INTERVAL 2 HOUR) AS n_late
FROM (SELECT *, date_trunc('hour', dt) AS window_start FROM item_state_log)
GROUP BY window_start, state_id
