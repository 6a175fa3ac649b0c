-- The dimension row that a lookup finds for each office.
SELECT * FROM branch_offices QUALIFY row_number() OVER (PARTITION BY office_id ORDER BY row_no) = 1
