WITH receipts AS (
    SELECT shk_id, min(dt) AS received_at FROM item_state_log
    WHERE shk_id >= 1 AND state_id = 'RCV'
    GROUP BY shk_id
), items AS (
    SELECT received_at::DATE AS received_date, date_diff('second', received_at, min(l.dt)) AS lead
    FROM receipts r
    LEFT JOIN item_state_log l ON l.shk_id = r.shk_id AND l.state_id = 'DLV' AND l.dt >= received_at
    GROUP BY r.shk_id, received_at
), days AS (
    SELECT received_date, count(*) AS n_received, count(lead) AS n_delivered,
           list(lead ORDER BY lead) FILTER (lead IS NOT NULL) AS leads
    FROM items
    GROUP BY received_date
)
SELECT received_date, n_received, n_delivered,
       leads[(n_delivered + 1) // 2] AS p50_seconds,
       leads[(9 * n_delivered + 9) // 10] AS p90_seconds
FROM days
