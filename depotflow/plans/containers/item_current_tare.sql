WITH arrivals AS (
    SELECT *, lag(tare_id) OVER (PARTITION BY shk_id ORDER BY sent_at, partition_no, offset_no)
              AS previous_tare_id
    FROM {{message_fields}}
    WHERE topic_name = 'tare_topic' AND shk_id >= 1 AND tare_id >= 1
    QUALIFY tare_id IS DISTINCT FROM previous_tare_id
)
SELECT shk_id, tare_id, sent_at AS since, previous_tare_id,
       count(previous_tare_id) OVER (PARTITION BY shk_id) AS n_moves
FROM arrivals
QUALIFY row_number() OVER (
    PARTITION BY shk_id ORDER BY sent_at DESC, partition_no DESC, offset_no DESC
) = 1
