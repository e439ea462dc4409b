WITH entries AS (
    SELECT search_id, generate_subscripts(filters, 1) AS place, unnest(filters, max_depth := 2) FROM saved_searches
), answerable AS (
    SELECT search_id, page_no::BIGINT AS page_no, page_size FROM saved_searches
    WHERE kind = 'filter' AND entity = 'profile' AND page_no >= 1 AND page_size BETWEEN 1 AND 10000
        AND search_id NOT IN (
            SELECT search_id FROM entries
            WHERE NOT (kind = 'numeric' AND field IN ('age', 'points', 'karma'))
                AND NOT (kind = 'tag' AND field IN ('tier', 'channel'))
        )
), cells AS (
    SELECT profile_id, unnest(['age', 'points', 'karma', 'tier', 'channel']) AS field,
        unnest([age, points, karma, NULL, NULL]) AS number, unnest([NULL, NULL, NULL, tier, channel]) AS tag
    FROM profiles WHERE soft_delete = 0
), failures AS (
    SELECT search_id, profile_id FROM entries JOIN cells USING (field)
    GROUP BY search_id, profile_id, field, IF(kind = 'numeric' AND NOT negate, 0, place)
    HAVING NOT bool_or(negate != CASE
        WHEN kind = 'numeric' AND number IS NULL THEN lo IS NULL
        WHEN kind = 'numeric' THEN coalesce(lo <= number, true) AND coalesce(number <= hi, true)
        WHEN tag IS NULL THEN list_has_any(coalesce(terms, []), ['', 'NULL'])
        ELSE tag NOT IN ('', 'NULL') AND list_contains(coalesce(terms, []), tag)
    END)
), answers AS (
    SELECT *, coalesce((
        SELECT list(profile_id ORDER BY profile_id) FROM profiles
        WHERE soft_delete = 0
            AND profile_id NOT IN (SELECT profile_id FROM failures WHERE failures.search_id = answerable.search_id)
    ), []) AS ids
    FROM answerable
)
SELECT search_id, len(ids) AS total, ids[(page_no - 1) * page_size + 1 : page_no * page_size] AS page_ids FROM answers
