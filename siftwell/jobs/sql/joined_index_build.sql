SELECT 'profile_places:' || profile_id AS doc_key, profile_id, name, tier, line1, nullif(city, '') AS city,
    IF(abs(lon) <= 180 AND abs(lat) <= 90, round(lon::VARCHAR::DECIMAL(38, 20), 6)::DOUBLE, NULL) AS lon,
    IF(abs(lon) <= 180 AND abs(lat) <= 90, round(lat::VARCHAR::DECIMAL(38, 20), 6)::DOUBLE, NULL) AS lat
FROM profiles LEFT JOIN addresses USING (address_id)
WHERE soft_delete = 0
