-- uses: score_outcomes
WITH flagged AS (
    SELECT DISTINCT model_version, fraud_probability AS threshold,
           count(*) FILTER (fraud_label = 1) OVER above AS tp,
           count(*) FILTER (fraud_label = 0) OVER above AS fp,
           sum(fraud_label * round(CAST(CAST(logged_amount AS VARCHAR) AS DECIMAL(30, 18)), 2))
               OVER above AS caught
    FROM score_outcomes
    WINDOW above AS (PARTITION BY model_version ORDER BY fraud_probability DESC)
)
SELECT model_version, review_cost,
       CAST(100 * (caught - review_cost * (tp + fp)) AS BIGINT) AS saved_cents, threshold, tp, fp
FROM (SELECT *, unnest([5, 25, 100, 500]) AS review_cost FROM flagged)
QUALIFY row_number() OVER (
    PARTITION BY model_version, review_cost ORDER BY saved_cents DESC, threshold DESC
) = 1
