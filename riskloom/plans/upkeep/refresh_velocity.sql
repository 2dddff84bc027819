-- uses: cell_velocity, merge_updates
WITH rebuilt AS (
    SELECT transaction_id, ts, count(*) OVER (
        PARTITION BY round(CAST(CAST(lat AS VARCHAR) AS DECIMAL(38, 20)), 2),
                     round(CAST(CAST(lon AS VARCHAR) AS DECIMAL(38, 20)), 2)
        ORDER BY epoch(date_trunc('second', ts)) RANGE 3600 PRECEDING) AS new_velocity
    FROM merge_updates
)
SELECT coalesce(o.transaction_id, n.transaction_id) AS transaction_id, coalesce(o.ts, n.ts) AS ts,
       CASE WHEN tx_velocity IS NULL THEN 'added' WHEN new_velocity IS NULL THEN 'removed'
            ELSE 'changed' END AS effect,
       tx_velocity AS old_velocity, new_velocity
FROM cell_velocity o FULL JOIN rebuilt n
  ON o.transaction_id IS NOT DISTINCT FROM n.transaction_id AND o.ts IS NOT DISTINCT FROM n.ts
WHERE tx_velocity IS DISTINCT FROM new_velocity
