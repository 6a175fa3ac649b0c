SELECT if(inserted_at < '2024-07-01', 'archive', 'log') AS store, * FROM item_state_log
UNION ALL
SELECT 'baseline', * FROM item_state_log
WHERE inserted_at < '2024-07-01'
QUALIFY row_number() OVER (PARTITION BY shk_id ORDER BY dt DESC, seq DESC) = 1
