WITH live AS (
    SELECT * FROM profiles WHERE soft_delete = 0
), winners AS (
    SELECT 'by_name' AS lookup, min(profile_id) AS profile_id FROM live
    WHERE contains(' ' || array_to_string(regexp_extract_all(lower(coalesce(name, '')), '\S+'), ' ') || ' ',
        ' maruvel quellmark ')
    UNION ALL
    SELECT 'top_rated', first(profile_id ORDER BY rating DESC NULLS LAST, profile_id DESC) FROM live
    WHERE tier = 'pro' AND verified
    UNION ALL
    SELECT 'gold_tier', min(profile_id) FROM live WHERE tier = 'gold'
)
SELECT lookup, profile_id IS NOT NULL AS found, profile_id, name, rating, line1
FROM winners LEFT JOIN profiles USING (profile_id) LEFT JOIN addresses USING (address_id)
