SELECT *,
       CAST(round(CAST(CAST(lat AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS lat_grid,
       CAST(round(CAST(CAST(lon AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS long_grid,
       CAST(epoch(date_trunc('second', ts)) AS BIGINT) AS epoch_second,
       if(lat + lon + merch_lat + merch_long IS NULL, NULL, 2 * 6371 * asin(sqrt(least(1,
           pow(sin(radians(merch_lat - lat) / 2), 2) + cos(radians(lat)) * cos(radians(merch_lat))
           * pow(sin(radians(merch_long - lon) / 2), 2))))) AS km
FROM txn_history
