WITH centres (filter_name, x, y, radius_m) AS (
    VALUES ('town_km', 12.45, 47.2, 15000), ('block_m', 12.503, 47.251, 800),
        ('dateline_mi', -179.98, -16.8, 20 * 1609.344), ('polar_ft', -160, 88, 3000000 * 0.3048)
)
SELECT filter_name, address_id,
    2 * 6371008.8 * asin(sqrt(least(1, sin(radians(lat - y) / 2) ** 2
        + cos(radians(lat)) * cos(radians(y)) * sin(radians(lon - x) / 2) ** 2))) AS distance_m
FROM centres JOIN addresses ON abs(lat - y) <= radius_m / 100000
WHERE abs(lon) <= 180 AND abs(lat) <= 90 AND distance_m <= radius_m
