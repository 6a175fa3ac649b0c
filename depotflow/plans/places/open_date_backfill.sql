WITH as_sent AS (
    SELECT partition_no, offset_no, m.office_id, wh_id::INTEGER AS wh_id,
           if(row_no IS NULL, DATE '1970-01-01', open_date) AS old_open_date
    FROM {{valid_place_messages}} m
    LEFT JOIN branch_offices o ON o.office_id = m.office_id AND loaded_at <= sent_at
    QUALIFY row_number() OVER (PARTITION BY partition_no, offset_no ORDER BY row_no) = 1
)
SELECT as_sent.*, if(row_no IS NULL, DATE '1970-01-01', open_date) AS new_open_date
FROM as_sent LEFT JOIN {{first_office_rows}} offices USING (office_id)
WHERE old_open_date IS DISTINCT FROM new_open_date
