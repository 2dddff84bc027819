-- uses: featured_history, featured_silver
WITH inputs AS (
    SELECT source_tag, is_new,
           unnest(['amount', 'hour_of_day', 'day_of_week', 'is_weekend', 'tx_velocity',
                   'is_outlier', 'card_merchant_dist']) AS feature,
           unnest([amount, hour_of_day, day_of_week, is_weekend, tx_velocity,
                   is_outlier, card_merchant_dist]) AS value
    FROM (
        SELECT *, false AS is_new FROM featured_history
        UNION ALL BY NAME
        SELECT *, true AS is_new FROM featured_silver
    )
    WHERE ts IS NOT NULL
), levels AS (
    SELECT source_tag, feature, value,
           count(*) FILTER (NOT is_new) AS n_old, count(*) FILTER (is_new) AS n_new
    FROM inputs GROUP BY ALL
), gaps AS (
    SELECT *, sum(n_old) OVER up_to / nullif(sum(n_old) OVER segment, 0)
              - sum(n_new) OVER up_to / nullif(sum(n_new) OVER segment, 0) AS gap
    FROM levels
    WINDOW segment AS (PARTITION BY source_tag, feature),
           up_to AS (PARTITION BY source_tag, feature ORDER BY value)
)
SELECT source_tag, feature,
       CAST(sum(n_old) AS BIGINT) AS old_rows, CAST(sum(n_new) AS BIGINT) AS new_rows,
       sum(value * n_old) / nullif(sum(n_old), 0) AS old_mean,
       sum(value * n_new) / nullif(sum(n_new), 0) AS new_mean,
       max(abs(gap)) AS ks_distance
FROM gaps GROUP BY source_tag, feature
