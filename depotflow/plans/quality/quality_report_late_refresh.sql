WITH days AS (
    SELECT dt_last::DATE AS dt_date,
           CASE count(*) FILTER (dt_writeoff >= '2024-07-08')
                WHEN 0 THEN 'kept' WHEN count(*) THEN 'added' ELSE 'replaced' END AS action
    FROM writeoff_records
    GROUP BY dt_date
)
SELECT * EXCLUDE (grain, period)
FROM days JOIN {{quality_metrics}} metrics ON grain = 'day' AND period = dt_date
