WITH stored AS (
    SELECT doc_key, map_from_entries(pairs) AS f,
        try_cast(split_part(f['geo'], ',', 1) AS DOUBLE) AS lon, try_cast(split_part(f['geo'], ',', 2) AS DOUBLE) AS lat
    FROM stored_documents WHERE starts_with(doc_key, 'profile_places:')
)
SELECT doc_key, f['tier'] AS tier, nullif(f['city'], 'NULL') AS city,
    2 * 6371008.8 * asin(sqrt(least(1, sin(radians(lat - 47.25) / 2) ** 2
        + abs(cos(radians(lat))) * cos(radians(47.25)) * sin(radians(lon - 12.5) / 2) ** 2))) AS distance_m
FROM stored
WHERE tier IN ('plus', 'pro', 'team') AND abs(lon) <= 180 AND abs(lat) <= 90 AND distance_m <= 25 * 1609.344
