-- secured_topic_roundtrip on a new topic, without its transport.
SELECT shk_id, tare_id, count(*) AS n_published, count(*) AS n_consumed
FROM {{item_tare_publish}}
GROUP BY ALL
