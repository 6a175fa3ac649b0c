SELECT partition_no, offset_no, sent_at, office_id, wh_id::INTEGER AS wh_id,
       isdeleted::SMALLINT AS isdeleted, 'kafka' AS entry,
       if(row_no IS NULL, DATE '1970-01-01', open_date) AS open_date,
       row_no IS NOT NULL AS matched
FROM {{valid_place_messages}} messages
LEFT JOIN {{first_office_rows}} offices USING (office_id)
