SELECT (dt_writeoff::DATE - dt_last::DATE)::INTEGER AS days, count(*) AS n_records,
       sum(count(*)) OVER (ORDER BY days) / sum(count(*)) OVER () AS share_booked
FROM writeoff_records
WHERE dt_last > '1970-01-01' AND dt_writeoff IS NOT NULL
GROUP BY days
