-- uses: score_outcomes
SELECT model_version,
       CASE grouping(source_tag, transaction_type)
           WHEN 0 THEN 'type' WHEN 1 THEN 'source' ELSE 'all' END AS grain,
       source_tag, transaction_type, count(*) AS payments,
       count(*) FILTER (fraud_label = 1 AND alert) AS caught,
       count(*) FILTER (fraud_label = 1 AND NOT alert) AS missed,
       count(*) FILTER (fraud_label = 0 AND alert) AS false_alarms,
       coalesce(sum(amount) FILTER (fraud_label = 1 AND NOT alert), 0) AS missed_amount
FROM score_outcomes GROUP BY model_version, ROLLUP (source_tag, transaction_type)
