SELECT * FROM {{valid_place_messages}}
WHERE place_cod >= 1
QUALIFY row_number() OVER (
    PARTITION BY place_cod ORDER BY sent_at DESC, partition_no DESC, offset_no DESC
) = 1
