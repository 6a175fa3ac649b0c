-- item_loss_risk without its scores.
SELECT DISTINCT shk_id,
       EXISTS (FROM lost_items l WHERE l.shk_id = s.shk_id AND dt_lost < '2024-07-15') AS was_lost
FROM item_state_log s
WHERE shk_id >= 1 AND inserted_at >= '2024-06-24' AND inserted_at < '2024-07-01'
  AND NOT EXISTS (FROM lost_items l WHERE l.shk_id = s.shk_id AND dt_lost < '2024-07-01')
