WITH mentions(kind, id, name) AS (
    SELECT 'employee', employee_id, employee_name FROM writeoff_records
    UNION ALL SELECT 'place', place_cod, place_name FROM writeoff_records
    UNION ALL SELECT 'block', wh_id, wh_name FROM writeoff_records
), usual AS (
    SELECT kind, id, first(name ORDER BY n DESC, name) AS name
    FROM (SELECT *, count(*) AS n FROM mentions WHERE id >= 1 AND name <> '' GROUP BY ALL)
    GROUP BY kind, id
)
SELECT shk_id, dt_last, employee_id, coalesce(e.name, employee_name) AS employee_name,
       place_cod, coalesce(p.name, place_name) AS place_name,
       wh_id, coalesce(b.name, wh_name) AS wh_name,
       list_count([e.name, p.name, b.name])::INTEGER AS n_filled
FROM writeoff_records
LEFT JOIN usual e ON e.kind = 'employee' AND e.id = if(employee_name <> '', NULL, employee_id)
LEFT JOIN usual p ON p.kind = 'place' AND p.id = if(place_name <> '', NULL, place_cod)
LEFT JOIN usual b ON b.kind = 'block' AND b.id = if(wh_name <> '', NULL, wh_id)
