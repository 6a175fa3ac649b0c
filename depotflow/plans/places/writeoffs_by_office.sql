WITH owners AS (
    SELECT wh_id, sent_at, office_id FROM {{valid_place_messages}} WHERE wh_id >= 1
    QUALIFY row_number() OVER (
        PARTITION BY wh_id, sent_at ORDER BY partition_no DESC, offset_no DESC
    ) = 1
), owned AS (
    SELECT w.shk_id, w.dt_writeoff, o.office_id
    FROM writeoff_records w
    ASOF LEFT JOIN owners o ON w.wh_id_writeoff = o.wh_id AND w.dt_writeoff >= o.sent_at
    WHERE w.dt_writeoff IS NOT NULL
)
SELECT date_trunc('month', dt_writeoff)::DATE AS month_start, office_id,
       if(row_no IS NULL, DATE '1970-01-01', open_date) AS open_date,
       count(*) AS n_records, count(DISTINCT shk_id) FILTER (shk_id >= 1) AS n_items
FROM owned LEFT JOIN {{first_office_rows}} offices USING (office_id)
GROUP BY ALL
