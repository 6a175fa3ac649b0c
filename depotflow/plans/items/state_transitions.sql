SELECT from_state, to_state, count(*) AS n_transitions, count(DISTINCT shk_id) AS n_items,
       count(*) / sum(count(*)) OVER (PARTITION BY from_state) AS share,
       avg(seconds) AS mean_seconds
FROM {{state_moves}}
WHERE to_state IS NOT NULL
GROUP BY from_state, to_state
