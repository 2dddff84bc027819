-- uses: featured_history
WITH counts AS (
    SELECT transaction_type, count(*) AS payments
    FROM txn_history WHERE ts < TIMESTAMP '2018-12-01' GROUP BY ALL
), with_vocabulary AS (
    SELECT *, (SELECT coalesce(list(transaction_type ORDER BY payments DESC, transaction_type), [])
               FROM counts) AS known
    FROM featured_history
)
SELECT transaction_id, ts, amount, hour_of_day, day_of_week, is_weekend, tx_velocity, is_outlier,
       card_merchant_dist, [if(kind = transaction_type, 1, 0) FOR kind IN known] AS type_vector,
       ts IS NULL AS skipped
FROM with_vocabulary
