-- uses: score_outcomes
WITH ranked AS (
    SELECT *, CAST(date_trunc('month', ts) AS DATE) AS month_start,
           (rank() OVER rising + count(*) OVER rising) / 2 AS midrank
    FROM score_outcomes
    WINDOW rising AS (PARTITION BY model_version, source_tag, date_trunc('month', ts)
                      ORDER BY fraud_probability)
)
SELECT model_version, source_tag, month_start, count(*) FILTER (fraud_label = 1) AS frauds,
       count(*) FILTER (fraud_label = 0) AS legit,
       (sum(midrank * fraud_label) - frauds * (frauds + 1) / 2) / nullif(frauds * legit, 0) AS auc
FROM ranked GROUP BY model_version, source_tag, month_start
