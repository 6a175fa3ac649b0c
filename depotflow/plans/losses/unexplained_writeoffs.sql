-- loss_reason_suggestion without its suggestions.
SELECT state_id, wh_id, count(*) FILTER (coalesce(lostreason_id, 0) = 0) AS n_unexplained
FROM writeoff_records
GROUP BY ALL
