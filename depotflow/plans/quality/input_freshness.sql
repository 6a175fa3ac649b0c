WITH arrivals(table_name, arrived) AS (
    SELECT 'item_state_log', inserted_at FROM item_state_log
    UNION ALL SELECT 'buffer_inserts', sent_at FROM buffer_inserts
    UNION ALL SELECT 'place_topic', sent_at FROM place_topic
    UNION ALL SELECT 'tare_topic', sent_at FROM tare_topic
    UNION ALL SELECT 'lost_items', dt_lost FROM lost_items
    UNION ALL SELECT 'writeoff_records', dt_writeoff FROM writeoff_records
)
SELECT table_name, max(arrived) AS newest,
       (epoch_ms(TIMESTAMP '2024-07-15') - epoch_ms(newest)) // 1000 AS lag_seconds,
       count(*) FILTER (arrived >= '2024-07-14') AS n_last_day,
       count(*) FILTER (arrived >= '2024-07-07' AND arrived < '2024-07-14') AS n_week_before,
       7 * n_last_day / nullif(n_week_before, 0) AS volume_ratio
FROM unnest([
    'item_state_log', 'buffer_inserts', 'place_topic', 'tare_topic',
    'lost_items', 'writeoff_records'
]) feeds(table_name)
LEFT JOIN (SELECT * FROM arrivals WHERE arrived < '2024-07-15') USING (table_name)
GROUP BY table_name
