SELECT DISTINCT update_id, model_version, transaction_id, ts, scored_at, received_at, u.amount,
       (epoch_us(received_at) - epoch_us(scored_at)) // 1000000 AS lead_seconds
FROM score_log JOIN txn_updates u USING (transaction_id, ts)
WHERE prediction = 1 AND fraud_probability >= 0.75 AND change_kind = 'chargeback'
  AND received_at BETWEEN scored_at AND scored_at + INTERVAL 30 DAYS
