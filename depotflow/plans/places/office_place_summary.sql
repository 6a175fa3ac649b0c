SELECT office_id, if(row_no IS NULL, DATE '1970-01-01', open_date) AS open_date,
       count(*) FILTER (NOT isdeleted) AS n_live, count(*) FILTER (isdeleted) AS n_deleted,
       count(DISTINCT wh_id) FILTER (NOT isdeleted) AS n_blocks
FROM {{latest_place_messages}} places
LEFT JOIN {{first_office_rows}} offices USING (office_id)
GROUP BY ALL
