WITH handovers AS (
    SELECT * FROM {{valid_place_messages}}
    WHERE wh_id >= 1
    QUALIFY office_id IS DISTINCT FROM
            lag(office_id) OVER (PARTITION BY wh_id ORDER BY sent_at, partition_no, offset_no)
)
SELECT wh_id, row_number() OVER in_order AS period_no, office_id, sent_at AS valid_from,
       lead(sent_at) OVER in_order AS valid_to
FROM handovers
WINDOW in_order AS (PARTITION BY wh_id ORDER BY sent_at, partition_no, offset_no)
