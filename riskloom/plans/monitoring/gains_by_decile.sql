-- uses: score_outcomes
WITH ranked AS (
    SELECT *, CAST(10 * (row_number() OVER (
                  PARTITION BY model_version
                  ORDER BY fraud_probability DESC, transaction_id NULLS LAST, ts
              ) - 1) // count(*) OVER model + 1 AS INTEGER) AS decile,
           sum(fraud_label) OVER model AS all_frauds, avg(fraud_label) OVER model AS usual_rate
    FROM score_outcomes WINDOW model AS (PARTITION BY model_version)
)
SELECT model_version, decile, count(*) AS payments, count(*) FILTER (fraud_label = 1) AS frauds,
       min(fraud_probability) AS min_probability,
       sum(sum(fraud_label)) OVER (PARTITION BY model_version ORDER BY decile)
           / nullif(all_frauds, 0) AS captured_share,
       avg(fraud_label) / nullif(usual_rate, 0) AS lift
FROM ranked GROUP BY model_version, decile, all_frauds, usual_rate
