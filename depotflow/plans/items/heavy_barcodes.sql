SELECT date_trunc('week', inserted_at)::DATE AS week_start, shk_id, count(*) AS n_scans,
       (sum(count(*)) OVER (PARTITION BY week_start))::BIGINT AS week_rows
FROM item_state_log
GROUP BY week_start, shk_id
QUALIFY 500 * n_scans >= week_rows
