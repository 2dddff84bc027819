-- uses: cell_velocity
SELECT lat_grid, long_grid, date_trunc('second', ts) AS at_second, count(*) AS payments, tx_velocity
FROM cell_velocity WHERE ts IS NOT NULL GROUP BY ALL
