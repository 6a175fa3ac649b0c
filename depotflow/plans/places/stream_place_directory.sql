SELECT place_cod, office_id, wh_id::INTEGER AS wh_id, place_name, sent_at
FROM {{latest_place_messages}}
WHERE NOT isdeleted
