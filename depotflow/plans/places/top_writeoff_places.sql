SELECT wh_id,
       (row_number() OVER (PARTITION BY wh_id ORDER BY n_items DESC, place_cod))::INTEGER
           AS place_rank,
       place_cod, n_items, n_items / sum(n_items) OVER (PARTITION BY wh_id) AS share
FROM (
    SELECT wh_id, place_cod, count(DISTINCT shk_id) AS n_items
    FROM writeoff_records
    WHERE wh_id >= 1 AND place_cod >= 1 AND shk_id >= 1
    GROUP BY ALL
)
QUALIFY place_rank <= 5
