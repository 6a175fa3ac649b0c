WITH in_table AS (
    SELECT shk_id, tare_id, count(*) AS n FROM item_tares
    WHERE shk_id IS NOT NULL AND tare_id IS NOT NULL
    GROUP BY ALL
), in_topic AS (
    SELECT shk_id, tare_id, count(*) AS n FROM {{message_fields}}
    WHERE topic_name = 'tare_topic' AND is_tare
    GROUP BY ALL
)
SELECT shk_id, tare_id, coalesce(in_table.n, 0) AS n_table, coalesce(in_topic.n, 0) AS n_topic,
       CASE WHEN n_topic = 0 THEN 'unpublished'
            WHEN n_table = 0 THEN 'unexpected'
            WHEN n_topic < n_table THEN 'too_few'
            ELSE 'too_many' END AS status
FROM in_table FULL JOIN in_topic USING (shk_id, tare_id)
WHERE n_table <> n_topic
