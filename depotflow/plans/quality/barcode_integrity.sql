WITH mentions AS (
    SELECT 'lost_items' AS table_name, shk_id FROM lost_items
    UNION ALL SELECT 'writeoff_records', shk_id FROM writeoff_records
    UNION ALL SELECT 'item_tares', shk_id FROM item_tares
), kinds AS (
    SELECT *, CASE WHEN shk_id IS NULL THEN 'null'
                   WHEN shk_id < 1 THEN 'sentinel'
                   WHEN shk_id IN (SELECT shk_id FROM item_state_log) THEN 'known'
                   WHEN shk_id IN (SELECT shk_id FROM stored_item_states) THEN 'known'
                   ELSE 'orphan' END AS kind
    FROM mentions
)
SELECT table_name, count(kind) AS n_rows, count(*) FILTER (kind = 'null') AS n_null,
       count(*) FILTER (kind = 'sentinel') AS n_sentinel,
       count(*) FILTER (kind = 'known') AS n_known, count(*) FILTER (kind = 'orphan') AS n_orphan,
       count(DISTINCT shk_id) FILTER (kind = 'orphan') AS n_orphan_items
FROM unnest(['lost_items', 'writeoff_records', 'item_tares']) checked(table_name)
LEFT JOIN kinds USING (table_name)
GROUP BY table_name
