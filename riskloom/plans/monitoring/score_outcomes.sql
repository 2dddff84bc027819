SELECT DISTINCT model_version, h.transaction_id, h.ts, fraud_probability, prediction, fraud_label,
       prediction = 1 AND fraud_probability >= 0.75 AS alert, s.amount AS logged_amount, h.amount,
       h.source_tag, h.transaction_type
FROM score_log s
JOIN txn_history h ON s.transaction_id IS NOT DISTINCT FROM h.transaction_id AND s.ts = h.ts
WHERE fraud_label IN (0, 1)
