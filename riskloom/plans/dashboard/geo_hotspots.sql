SELECT DISTINCT model_version, transaction_id, txn_history.ts, lat AS latitude, lon AS longitude
FROM txn_history JOIN score_log USING (transaction_id)
WHERE prediction = 1 AND fraud_probability >= 0.75 AND lat IS NOT NULL AND lon IS NOT NULL
