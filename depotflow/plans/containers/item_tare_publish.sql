SELECT shk_id, tare_id, json_object('shk_id', shk_id, 'tare_id', tare_id)::VARCHAR AS message
FROM item_tares
WHERE shk_id IS NOT NULL AND tare_id IS NOT NULL
