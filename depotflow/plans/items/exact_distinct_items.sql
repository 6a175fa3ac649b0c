-- The true numbers that distinct_items_rollup estimates.
SELECT grain, date_trunc(nullif(grain, 'all'), dt)::DATE AS period_start, state_id,
       count(*) AS n_rows, count(DISTINCT shk_id) AS n_items
FROM (SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain FROM item_state_log)
GROUP BY ALL
