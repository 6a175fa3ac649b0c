WITH literals AS (
    SELECT insert_id, unnest(tuples) AS t, generate_subscripts(tuples, 1) AS tuple_no
    FROM (SELECT DISTINCT ON (insert_id) * FROM buffer_inserts)
), typed AS (
    SELECT insert_id, tuple_no::INTEGER AS tuple_no,
           CASE WHEN regexp_full_match(t.shk_id, '-?[0-9]+')
                THEN try_cast(t.shk_id AS BIGINT) END AS shk_id,
           CASE WHEN try_cast(t.dt AS TIMESTAMP)::VARCHAR = t.dt AND length(t.dt) = 19
                THEN try_cast(t.dt AS TIMESTAMP) END AS dt,
           t.state_id AS state_id
    FROM literals
)
SELECT * FROM typed
QUALIFY NOT bool_or(shk_id IS NULL OR dt IS NULL OR state_id IS NULL) OVER (PARTITION BY insert_id)
