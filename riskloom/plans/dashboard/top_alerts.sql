SELECT model_version,
       CAST(row_number() OVER (
           PARTITION BY model_version ORDER BY fraud_probability DESC, transaction_id NULLS LAST, ts
       ) AS INTEGER) AS place,
       transaction_id, ts, amount, transaction_type, fraud_probability
FROM score_log WHERE prediction = 1 AND fraud_probability >= 0.75
QUALIFY place <= 100
