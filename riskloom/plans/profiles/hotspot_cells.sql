WITH tiled AS (
    SELECT CAST(floor(lat * 10) AS INTEGER) AS tile_lat,
           CAST(floor(lon * 10) AS INTEGER) AS tile_lon,
           amount, fraud_label,
           EXISTS (SELECT 1 FROM score_log s
                   WHERE s.transaction_id IS NOT DISTINCT FROM h.transaction_id AND s.ts = h.ts
                     AND prediction = 1 AND fraud_probability >= 0.75) AS alerted
    FROM txn_history h WHERE lat IS NOT NULL AND lon IS NOT NULL
)
SELECT tile_lat, tile_lon, count(*) AS payments, count(*) FILTER (alerted) AS alerts,
       count(*) FILTER (alerted AND fraud_label = 1) AS confirmed, alerts / payments AS alert_rate,
       sum(amount) FILTER (alerted) AS alert_amount
FROM tiled GROUP BY tile_lat, tile_lon HAVING bool_or(alerted)
