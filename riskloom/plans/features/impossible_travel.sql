-- uses: timed_cards
WITH sightings AS (
    SELECT DISTINCT card_id, ts, merch_lat, merch_long FROM timed_cards
    WHERE card_id IS NOT NULL AND ts IS NOT NULL AND merch_lat + merch_long IS NOT NULL
), hops AS (
    SELECT *, lag(ts) OVER card AS previous_ts, lag(merch_lat) OVER card AS lat,
           lag(merch_long) OVER card AS lon
    FROM sightings WINDOW card AS (PARTITION BY card_id ORDER BY ts, merch_lat, merch_long)
)
SELECT card_id, ts, merch_lat, merch_long, previous_ts,
       2 * 6371 * asin(sqrt(least(1,
           pow(sin(radians(merch_lat - lat) / 2), 2) + cos(radians(lat)) * cos(radians(merch_lat))
           * pow(sin(radians(merch_long - lon) / 2), 2)))) AS km,
       km / nullif(date_diff('second', previous_ts, ts) / 3600, 0) AS kmh
FROM hops WHERE previous_ts IS NOT NULL AND km > 100 AND (ts = previous_ts OR kmh > 900)
