WITH limits AS (
    SELECT source_tag, transaction_type, count(*) AS payments,
           list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_amount,
           list(amount ORDER BY amount)[(99 * count(*) + 99) // 100] AS p99_amount
    FROM txn_history GROUP BY source_tag, transaction_type
)
SELECT limits.*, count(*) FILTER (amount > p99_amount) AS over_p99,
       count(*) FILTER (amount > 50000) AS over_fixed, count(*) FILTER (fraud_label = 1) AS frauds,
       count(*) FILTER (fraud_label = 1 AND amount > p99_amount) AS frauds_over_p99,
       count(*) FILTER (fraud_label = 1 AND amount > 50000) AS frauds_over_fixed
FROM limits JOIN txn_history USING (source_tag, transaction_type) GROUP BY ALL
