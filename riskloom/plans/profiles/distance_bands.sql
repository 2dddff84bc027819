-- uses: placed_history
SELECT source_tag,
       CASE WHEN km IS NULL THEN 'unknown' WHEN km < 1 THEN 'under_1' WHEN km < 10 THEN 'under_10'
            WHEN km < 100 THEN 'under_100' WHEN km < 1000 THEN 'under_1000' ELSE 'from_1000'
       END AS band,
       count(*) AS payments, count(*) FILTER (fraud_label IN (0, 1)) AS labelled,
       count(*) FILTER (fraud_label = 1) AS frauds,
       avg(fraud_label) FILTER (fraud_label IN (0, 1)) AS fraud_rate, avg(km) AS mean_km
FROM placed_history GROUP BY ALL
