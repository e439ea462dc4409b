WITH circles AS (
    FROM (VALUES ('town', 12.5, 47.25, 5000), ('antimeridian', 180, -17, 60 * 1609.344), ('pole', 0, 90, 900000))
    AS circles(search_name, x, y, metres)
), places AS (
    SELECT 'profile_places:' || profile_id AS doc_key, name, round(lon, 6) AS lon, round(lat, 6) AS lat
    FROM profiles JOIN addresses USING (address_id) WHERE soft_delete = 0 AND abs(lon) <= 180 AND abs(lat) <= 90
)
SELECT search_name, places.* FROM circles, places
WHERE 2 * 6371008.8 * asin(sqrt(least(1, sin(radians(lat - y) / 2) ** 2
    + abs(cos(radians(lat)) * cos(radians(y))) * sin(radians(lon - x) / 2) ** 2))) <= metres
