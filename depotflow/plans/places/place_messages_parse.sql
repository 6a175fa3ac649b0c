SELECT partition_no, offset_no, office_id, wh_id, isdeleted, entry,
       CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
            WHEN doc IS NULL THEN 'not_object'
            WHEN office_id IS NULL OR wh_id IS NULL OR isdeleted IS NULL THEN 'incomplete'
            WHEN NOT is_place THEN 'out_of_range'
            ELSE 'valid' END AS verdict
FROM {{message_fields}}
WHERE topic_name = 'place_topic'
