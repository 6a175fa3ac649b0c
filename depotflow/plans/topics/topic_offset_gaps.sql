WITH positions AS (
    SELECT 'place_topic' AS topic_name, * FROM place_topic
    UNION ALL
    SELECT 'tare_topic', * FROM tare_topic
)
SELECT topic_name, partition_no, lag(offset_no) OVER in_order + 1 AS first_missing,
       offset_no - 1 AS last_missing, offset_no - first_missing AS n_missing,
       lag(sent_at) OVER in_order AS sent_before, sent_at AS sent_after
FROM positions
WINDOW in_order AS (PARTITION BY topic_name, partition_no ORDER BY offset_no)
QUALIFY n_missing > 0
