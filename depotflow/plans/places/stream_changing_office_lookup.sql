SELECT partition_no, offset_no, m.office_id, wh_id::INTEGER AS wh_id,
       isdeleted::SMALLINT AS isdeleted,
       if(row_no IS NULL, DATE '1970-01-01', open_date) AS open_date,
       row_no IS NOT NULL AS matched
FROM {{valid_place_messages}} m
LEFT JOIN branch_offices o
       ON o.office_id = m.office_id AND (sent_at >= '2024-06-17' OR loaded_at < '2024-06-17')
QUALIFY row_number() OVER (PARTITION BY partition_no, offset_no ORDER BY row_no) = 1
