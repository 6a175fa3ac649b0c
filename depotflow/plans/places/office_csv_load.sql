WITH split AS (
    SELECT line_no, regexp_extract(
               line_text,
               '^(' || repeat('("(?:[^"]|"")*"|[^",][^,]*|),', 2)
                    || '("(?:[^"]|"")*"|[^",][^,]*|))$',
               ['whole', 'id', 'name', 'day']
           ) AS f
    FROM office_csv_lines
    WHERE line_text NOT IN ('', 'office_id,office_name,open_date')
), unquoted AS (
    SELECT line_no, f.whole = '' AS misshapen,
           [if(x LIKE '"%', replace(x[2:-2], '""', '"'), x) FOR x IN [f.id, f.name, f.day]] AS v
    FROM split
), judged AS (
    SELECT *, CASE
        WHEN misshapen THEN 'bad_shape'
        WHEN NOT regexp_full_match(v[1], '[0-9]+') OR try_cast(v[1] AS BIGINT) IS NULL THEN 'bad_id'
        WHEN v[3] = '' OR (try_cast(v[3] AS DATE)::VARCHAR = v[3] AND length(v[3]) = 10)
            THEN 'loaded'
        ELSE 'bad_date' END AS status
    FROM unquoted
)
SELECT line_no, status,
       CASE WHEN status = 'loaded' THEN try_cast(v[1] AS BIGINT) END AS office_id,
       CASE WHEN status = 'loaded' THEN v[2] END AS office_name,
       CASE WHEN status = 'loaded' THEN try_cast(v[3] AS DATE) END AS open_date
FROM judged
