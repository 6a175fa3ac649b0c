WITH exported AS (
    SELECT * FROM {{office_csv_load}} WHERE status = 'loaded'
    QUALIFY row_number() OVER (PARTITION BY office_id ORDER BY line_no DESC) = 1
)
SELECT office_id, coalesce(e.open_date, s.open_date) AS open_date, s.open_date AS old_open_date,
       CASE WHEN row_no IS NULL THEN 'inserted'
            WHEN line_no IS NULL THEN 'untouched'
            WHEN e.open_date IS NULL OR e.open_date = s.open_date THEN 'unchanged'
            ELSE 'updated' END AS action
FROM exported e FULL JOIN {{first_office_rows}} s USING (office_id)
WHERE office_id IS NOT NULL
