WITH RECURSIVE tiles AS (
    SELECT [CAST(floor(merch_lat * 10) AS INTEGER), CAST(floor(merch_long * 10) AS INTEGER)]
               AS tile,
           count(*) AS frauds
    FROM txn_history WHERE fraud_label = 1 AND merch_lat + merch_long IS NOT NULL GROUP BY ALL
), connected(tile, frauds, other, other_frauds) AS (
    SELECT tile, frauds, tile, frauds FROM tiles
    UNION
    SELECT c.tile, c.frauds, t.tile, t.frauds FROM connected c
    JOIN tiles t ON abs(t.tile[1] - c.other[1]) <= 1 AND abs(t.tile[2] - c.other[2]) <= 1
)
SELECT tile[1] AS tile_lat, tile[2] AS tile_lon, frauds, min(other)[1] AS region_lat,
       min(other)[2] AS region_lon, count(*) AS region_tiles,
       CAST(sum(other_frauds) AS BIGINT) AS region_frauds
FROM connected GROUP BY tile, frauds
