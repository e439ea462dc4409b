WITH centres AS (
    SELECT search_id, lon AS x, lat AS y,
        radius * CASE unit WHEN 'm' THEN 1 WHEN 'km' THEN 1000 WHEN 'mi' THEN 1609.344
            WHEN 'ft' THEN 0.3048 END AS radius_m
    FROM saved_searches WHERE kind = 'geo' AND abs(lon) <= 180 AND abs(lat) <= 90 AND radius > 0
), matches AS (
    SELECT search_id, address_id,
        2 * 6371008.8 * asin(sqrt(least(1, sin(radians(lat - y) / 2) ** 2
            + cos(radians(lat)) * cos(radians(y)) * sin(radians(lon - x) / 2) ** 2))) AS distance_m
    FROM centres JOIN addresses ON abs(lat - y) <= radius_m / 100000
    WHERE abs(lon) <= 180 AND abs(lat) <= 90 AND distance_m <= radius_m
)
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY round(distance_m, 3), address_id) AS pos,
    address_id, distance_m, count(*) OVER (PARTITION BY search_id) AS total
FROM matches
QUALIFY pos <= 20
