-- uses: score_outcomes
WITH counts AS (
    SELECT model_version,
           count(*) FILTER (prediction = 1 AND fraud_label = 1) AS tp,
           count(*) FILTER (prediction = 1 AND fraud_label = 0) AS fp,
           count(*) FILTER (prediction = 0 AND fraud_label = 1) AS fn,
           count(*) FILTER (prediction = 0 AND fraud_label = 0) AS tn,
           avg(fraud_label) AS w
    FROM score_outcomes GROUP BY ALL
), classes AS (
    SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS p1,
           coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
           coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0,
           coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1,
           coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0
    FROM counts
)
SELECT model_version, tp, fp, fn, tn, w * p1 + (1 - w) * p0 AS weighted_precision,
       w * r1 + (1 - w) * r0 AS weighted_recall, w * f1 + (1 - w) * f0 AS weighted_f1,
       p1 AS fraud_precision, r1 AS fraud_recall, f1 AS fraud_f1
FROM classes
