WITH messages AS (
    SELECT office_id, count(*) AS n_messages FROM {{valid_place_messages}} GROUP BY office_id
)
SELECT office_id, n_messages, count(row_no) AS n_office_rows,
       count(DISTINCT coalesce(open_date::VARCHAR, 'none')) FILTER (row_no IS NOT NULL) AS n_dates,
       CASE WHEN n_office_rows = 0 THEN 'unknown'
            WHEN n_dates > 1 THEN 'conflicting'
            WHEN count(open_date) = 0 THEN 'undated'
            ELSE 'ok' END AS status
FROM messages LEFT JOIN branch_offices USING (office_id)
GROUP BY office_id, n_messages
