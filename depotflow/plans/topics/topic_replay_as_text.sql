SELECT partition_no, offset_no,
       CASE WHEN payload IS NULL THEN 'empty'
            WHEN try(decode(payload)) IS NULL THEN 'undecodable'
            ELSE 'text' END AS status,
       try(decode(payload)) AS message
FROM tare_topic
