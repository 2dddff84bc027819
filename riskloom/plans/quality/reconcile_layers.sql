-- uses: harmonised_feeds, clean_silver
WITH arrived AS (
    SELECT source_tag, count(*) AS feed_rows,
           count(*) FILTER (amount IS NULL OR isnan(amount)) AS amounts_filled,
           count(*) FILTER (transaction_type IS NULL) AS types_filled,
           coalesce(sum(amount) FILTER (NOT isnan(amount)), 0) AS feed_amount
    FROM harmonised_feeds GROUP BY source_tag
)
SELECT arrived.*, feed_rows - count(amount) AS duplicates_dropped, count(amount) AS silver_rows,
       coalesce(sum(amount), 0) AS silver_amount, count(*) FILTER (amount > 50000) AS outliers,
       count(amount) FILTER (fraud_label IS NULL OR fraud_label NOT IN (0, 1)) AS unlabelled,
       count(*) FILTER (fraud_label IN (0, 1) AND ts IS NULL) AS untimed,
       count(*) FILTER (fraud_label IN (0, 1) AND ts IS NOT NULL) AS usable
FROM arrived LEFT JOIN clean_silver USING (source_tag)
GROUP BY 1, 2, 3, 4, 5
