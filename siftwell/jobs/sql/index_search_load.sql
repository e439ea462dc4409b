WITH page AS (
    SELECT doc_key, row_number() OVER (ORDER BY doc_key) AS pos, count(*) OVER () AS total,
        try_cast(regexp_extract(split_part(doc_key, ':', 2), '^\d+$') AS BIGINT) AS profile_id
    FROM (SELECT doc_key, map_from_entries(pairs)['line1'] AS line1 FROM stored_documents)
    WHERE starts_with(doc_key, 'profile_places:')
        AND list_has_any(regexp_extract_all(lower(coalesce(line1, '')), '\S+'), ['river', 'garden', 'quay'])
    QUALIFY pos <= 1000
)
SELECT page.*, profiles.profile_id IS NOT NULL AS found, name, tier
FROM page LEFT JOIN profiles ON page.profile_id = profiles.profile_id
