SELECT profile_id, name, age, tier, city
FROM profiles JOIN addresses USING (address_id)
WHERE soft_delete = 0 AND (age IS NULL OR age >= 40 OR age <= 28) AND balance >= 9.99999 AND karma IS DISTINCT FROM 0
    AND tier IN ('free', 'plus', 'pro') AND channel IS DISTINCT FROM 'reseller'
    AND regexp_matches(lower(name), '(^|\s)(ma|od|qu)')
    AND NOT regexp_matches(lower(coalesce(bio, '')), '(^|\s)free\s+gift(\s|$)')
    AND abs(lon) <= 180 AND abs(lat) <= 90
    AND 2 * 6371008.8 * asin(sqrt(least(1, sin(radians(lat - 47.25) / 2) ** 2
        + cos(radians(lat)) * cos(radians(47.25)) * sin(radians(lon - 12.5) / 2) ** 2))) <= 200000
