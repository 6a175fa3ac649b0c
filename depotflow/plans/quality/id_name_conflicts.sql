WITH mentions(kind, entity_id, name) AS (
    SELECT 'employee', employee_id, employee_name FROM writeoff_records
    UNION ALL SELECT 'employee', employee_id_writeoff, employee_name_writeoff FROM writeoff_records
    UNION ALL SELECT 'block', wh_id, wh_name FROM writeoff_records
    UNION ALL SELECT 'block', wh_id_writeoff, wh_name_writeoff FROM writeoff_records
    UNION ALL SELECT 'place', place_cod, place_name FROM writeoff_records
), names AS (
    SELECT *, count(*) AS n FROM mentions WHERE entity_id >= 1 AND name <> '' GROUP BY ALL
)
SELECT kind, entity_id, count(*) AS n_names, sum(n)::BIGINT AS n_mentions,
       first(name ORDER BY n DESC, name) AS usual_name, max(n) AS n_usual
FROM names
GROUP BY kind, entity_id
HAVING count(*) > 1
