SELECT partition_no, offset_no, office_id, wh_id::INTEGER AS wh_id,
       isdeleted::SMALLINT AS isdeleted, coalesce(entry, 'kafka') AS entry
FROM {{valid_place_messages}}
