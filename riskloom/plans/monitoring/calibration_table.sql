-- uses: score_outcomes
SELECT model_version, CAST(least(floor(fraud_probability * 10), 9) AS INTEGER) AS bin_no,
       count(*) AS payments, count(*) FILTER (fraud_label = 1) AS frauds,
       avg(fraud_probability) AS mean_probability, avg(fraud_label) AS fraud_rate,
       avg(pow(fraud_probability - fraud_label, 2)) AS brier
FROM score_outcomes GROUP BY ALL
