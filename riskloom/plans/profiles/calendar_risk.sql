-- uses: featured_history
SELECT source_tag, day_of_week, hour_of_day, is_weekend, count(*) AS payments,
       count(*) FILTER (fraud_label IN (0, 1)) AS labelled,
       count(*) FILTER (fraud_label = 1) AS frauds,
       avg(fraud_label) FILTER (fraud_label IN (0, 1)) AS fraud_rate, sum(amount) AS volume
FROM featured_history GROUP BY ALL
