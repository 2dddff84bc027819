-- uses: featured_history
WITH observations AS (
    SELECT source_tag, fraud_label,
           unnest(['amount', 'hour_of_day', 'day_of_week', 'is_weekend', 'tx_velocity',
                   'is_outlier', 'card_merchant_dist']) AS feature,
           unnest([amount, hour_of_day, day_of_week, is_weekend, tx_velocity,
                   is_outlier, card_merchant_dist]) AS x
    FROM featured_history WHERE ts IS NOT NULL AND fraud_label IN (0, 1)
)
SELECT source_tag, feature, count(*) AS payments, min(x) AS min_value, max(x) AS max_value,
       avg(x) FILTER (fraud_label = 0) AS mean_legit, avg(x) FILTER (fraud_label = 1) AS mean_fraud,
       stddev_pop(x) AS std_dev
FROM observations GROUP BY ALL
