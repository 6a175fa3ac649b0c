-- The messages of both topics with their text, if it is a JSON object.
WITH decoded AS (
    SELECT 'place_topic' AS topic_name, *, try(decode(payload)) AS text FROM place_topic
    UNION ALL
    SELECT 'tare_topic', *, try(decode(payload)) FROM tare_topic
)
SELECT *, CASE WHEN json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT'
               THEN text END AS doc
FROM decoded
