SELECT period::DATE AS dt_date, * EXCLUDE (grain, period)
FROM {{quality_metrics}}
WHERE grain = 'day' AND period >= '2024-06-01' AND period < '2024-07-01'
