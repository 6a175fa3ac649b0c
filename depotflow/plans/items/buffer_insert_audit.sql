WITH inserts AS (
    SELECT insert_id, any_value(tuples) AS tuples, count(*) - 1 AS n_resends
    FROM buffer_inserts
    GROUP BY insert_id
), judged AS (
    SELECT *, CASE
        WHEN coalesce(len(tuples), 0) = 0 THEN 'empty'
        WHEN insert_id IN (SELECT insert_id FROM {{buffered_log_ingest}}) THEN 'accepted'
        WHEN len([t FOR t IN tuples IF t IS NULL]) > 0 THEN 'null_tuple'
        WHEN len([t FOR t IN tuples IF regexp_full_match(t.shk_id, '-?[0-9]+')
                  AND try_cast(t.shk_id AS BIGINT) IS NOT NULL]) < len(tuples) THEN 'bad_shk_id'
        WHEN len([t FOR t IN tuples IF try_cast(t.dt AS TIMESTAMP)::VARCHAR = t.dt
                  AND length(t.dt) = 19]) < len(tuples) THEN 'bad_dt'
        ELSE 'bad_state_id' END AS outcome
    FROM inserts
)
SELECT outcome, count(*) AS n_inserts, sum(n_resends)::BIGINT AS n_resends,
       sum(coalesce(len(tuples), 0))::BIGINT AS n_tuples, min(insert_id) AS first_insert_id
FROM judged
GROUP BY outcome
