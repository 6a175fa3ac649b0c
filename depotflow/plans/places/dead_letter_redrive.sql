WITH written AS (
    SELECT partition_no, offset_no,
           coalesce(doc -> '$.office_id', doc -> '$.OFFICE_ID')::VARCHAR AS office,
           coalesce(doc -> '$.wh_id', doc -> '$.WH_ID')::VARCHAR AS block,
           coalesce(doc -> '$.isdeleted', doc -> '$.ISDELETED')::VARCHAR AS flag
    FROM {{message_fields}}
    WHERE topic_name = 'place_topic' AND NOT is_place
), repaired AS (
    SELECT partition_no, offset_no,
           CASE WHEN regexp_full_match(office, '[0-9]+|"[0-9]+"')
                THEN try_cast(trim(office, '"') AS BIGINT) END AS office_id,
           CASE WHEN regexp_full_match(block, '[0-9]+|"[0-9]+"')
                THEN try_cast(trim(block, '"') AS INTEGER) END AS wh_id,
           CASE WHEN flag IN ('true', '1', '"true"') THEN 1
                WHEN flag IN ('false', '0', '"false"') THEN 0 END::SMALLINT AS isdeleted
    FROM written
), recovered AS (
    SELECT repaired.*, if(row_no IS NULL, DATE '1970-01-01', open_date) AS open_date
    FROM repaired LEFT JOIN {{first_office_rows}} offices USING (office_id)
    WHERE office_id IS NOT NULL AND wh_id <= 65535 AND isdeleted IS NOT NULL
)
SELECT partition_no, offset_no, office_id IS NOT NULL AS recovered,
       office_id, wh_id, isdeleted, open_date
FROM written LEFT JOIN recovered USING (partition_no, offset_no)
