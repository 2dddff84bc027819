WITH latest AS (
    SELECT *, CAST(ts AS DATE) AS txn_date, fraud_probability * amount AS expected_loss
    FROM score_log
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id, ts ORDER BY scored_at DESC, model_version DESC) = 1
)
SELECT txn_date,
       CAST(row_number() OVER (
           PARTITION BY txn_date ORDER BY expected_loss DESC, transaction_id NULLS LAST, ts
       ) AS INTEGER) AS place,
       transaction_id, ts, model_version, amount, fraud_probability, expected_loss
FROM latest WHERE expected_loss > 0
QUALIFY place <= 20
