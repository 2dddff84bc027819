SELECT transaction_id, ts, amount, transaction_type, CAST(fraud_label AS BIGINT) AS fraud_label,
       if(amount > 50000, 1, 0) AS is_outlier, CAST(hour(ts) AS INTEGER) AS hour_of_day
FROM txn_history
