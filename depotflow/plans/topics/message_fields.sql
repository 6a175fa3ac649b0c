-- The messages of both topics with the fields that have the expected type.
WITH fields AS (
    SELECT *,
           CASE WHEN json_type(doc, '$.office_id') LIKE '%BIGINT'
                THEN try_cast(doc ->> '$.office_id' AS BIGINT) END AS office_id,
           CASE WHEN json_type(doc, '$.wh_id') LIKE '%BIGINT'
                THEN try_cast(doc ->> '$.wh_id' AS BIGINT) END AS wh_id,
           CASE WHEN json_type(doc, '$.place_cod') LIKE '%BIGINT'
                THEN try_cast(doc ->> '$.place_cod' AS BIGINT) END AS place_cod,
           CASE WHEN json_type(doc, '$.shk_id') LIKE '%BIGINT'
                THEN try_cast(doc ->> '$.shk_id' AS BIGINT) END AS shk_id,
           CASE WHEN json_type(doc, '$.tare_id') LIKE '%BIGINT'
                THEN try_cast(doc ->> '$.tare_id' AS BIGINT) END AS tare_id,
           CASE WHEN json_type(doc, '$.isdeleted') = 'BOOLEAN'
                THEN (doc ->> '$.isdeleted') = 'true' END AS isdeleted,
           CASE WHEN json_type(doc, '$.entry') = 'VARCHAR' THEN doc ->> '$.entry' END AS entry,
           CASE WHEN json_type(doc, '$.place_name') = 'VARCHAR'
                THEN doc ->> '$.place_name' END AS place_name
    FROM {{message_documents}}
)
SELECT *,
       coalesce(office_id >= 0 AND wh_id BETWEEN 0 AND 65535 AND isdeleted IS NOT NULL, false)
           AS is_place,
       shk_id IS NOT NULL AND tare_id IS NOT NULL AS is_tare
FROM fields
