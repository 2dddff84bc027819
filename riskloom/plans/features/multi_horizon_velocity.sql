-- uses: placed_history
WITH timed AS (
    SELECT *,
           CAST(round(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38, 18)), 2) * 100 AS BIGINT) AS cents
    FROM placed_history WHERE ts IS NOT NULL
)
SELECT transaction_id, ts,
       count(*) OVER ten_minutes AS count_10m, count(*) OVER one_hour AS count_1h,
       count(*) OVER one_day AS count_1d, count(*) OVER one_week AS count_7d,
       CAST(sum(cents) OVER ten_minutes AS BIGINT) AS cents_10m,
       CAST(sum(cents) OVER one_hour AS BIGINT) AS cents_1h,
       CAST(sum(cents) OVER one_day AS BIGINT) AS cents_1d,
       CAST(sum(cents) OVER one_week AS BIGINT) AS cents_7d
FROM timed
WINDOW ten_minutes AS (PARTITION BY lat_grid, long_grid ORDER BY epoch_second RANGE 600 PRECEDING),
       one_hour AS (PARTITION BY lat_grid, long_grid ORDER BY epoch_second RANGE 3600 PRECEDING),
       one_day AS (PARTITION BY lat_grid, long_grid ORDER BY epoch_second RANGE 86400 PRECEDING),
       one_week AS (PARTITION BY lat_grid, long_grid ORDER BY epoch_second RANGE 604800 PRECEDING)
