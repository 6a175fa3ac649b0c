SELECT topic_name, partition_no,
       CASE WHEN is_place THEN 'place' WHEN is_tare THEN 'tare' ELSE 'dead_letter' END AS route,
       count(*) AS n_messages, max(offset_no) AS last_offset
FROM {{message_fields}}
GROUP BY ALL
