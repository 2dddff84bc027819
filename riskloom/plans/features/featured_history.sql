-- uses: placed_history
SELECT *,
       CAST(hour(ts) AS INTEGER) AS hour_of_day,
       CAST(dayofweek(ts) + 1 AS INTEGER) AS day_of_week,
       if(dayofweek(ts) IN (0, 6), 1, 0) AS is_weekend,
       count(*) OVER (PARTITION BY lat_grid, long_grid ORDER BY epoch_second
                      RANGE 3600 PRECEDING) AS tx_velocity,
       if(amount > 50000, 1, 0) AS is_outlier,
       coalesce(km, 0) AS card_merchant_dist
FROM placed_history
