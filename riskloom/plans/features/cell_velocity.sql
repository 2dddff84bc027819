-- uses: featured_history
SELECT transaction_id, ts, lat_grid, long_grid, tx_velocity FROM featured_history
