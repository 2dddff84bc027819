WITH scores AS (
    SELECT DISTINCT *, least(floor(fraud_probability * 10), 9) AS bin_no FROM score_log
), months AS (
    SELECT model_version, CAST(date_trunc('month', ts) AS DATE) AS month_start,
           count(*) AS payments,
           avg(fraud_probability) AS mean_probability, list(bin_no) AS bins
    FROM scores GROUP BY ALL
), shares AS (
    SELECT * EXCLUDE (bins), (len([x FOR x IN bins IF x = bin_no]) + 0.5) / (payments + 5) AS a
    FROM (SELECT *, unnest(range(10)) AS bin_no FROM months)
), compared AS (
    SELECT *, first(a) OVER (PARTITION BY model_version, bin_no ORDER BY month_start) AS b
    FROM shares
)
SELECT model_version, month_start, payments, mean_probability, sum((a - b) * ln(a / b)) AS psi
FROM compared GROUP BY ALL
