-- uses: clean_silver
SELECT * EXCLUDE (lat_grid, long_grid, epoch_second, km),
       CAST(hour(ts) AS INTEGER) AS hour_of_day,
       CAST(dayofweek(ts) + 1 AS INTEGER) AS day_of_week,
       if(dayofweek(ts) IN (0, 6), 1, 0) AS is_weekend,
       count(*) OVER (PARTITION BY lat_grid, long_grid ORDER BY epoch_second
                      RANGE 3600 PRECEDING) AS tx_velocity,
       coalesce(km, 0) AS card_merchant_dist
FROM (
    SELECT *,
           round(CAST(CAST(lat AS VARCHAR) AS DECIMAL(38, 20)), 2) AS lat_grid,
           round(CAST(CAST(lon AS VARCHAR) AS DECIMAL(38, 20)), 2) AS long_grid,
           CAST(epoch(ts) AS BIGINT) AS epoch_second,
           if(lat + lon + merch_lat + merch_long IS NULL, NULL, 2 * 6371 * asin(sqrt(least(1,
               pow(sin(radians(merch_lat - lat) / 2), 2) + cos(radians(lat))
               * cos(radians(merch_lat)) * pow(sin(radians(merch_long - lon) / 2), 2))))) AS km
    FROM clean_silver
)
