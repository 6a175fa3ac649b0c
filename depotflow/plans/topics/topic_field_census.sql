SELECT field.key AS field_name,
       CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(field.type)
            ELSE 'number' END AS json_type,
       count(*) AS n_messages, min(sent_at) AS first_sent, max(sent_at) AS last_sent,
       field.key IN ('office_id', 'wh_id', 'isdeleted', 'entry') AS in_schema
FROM {{message_documents}} messages, json_each(doc) field
WHERE topic_name = 'place_topic'
GROUP BY ALL
