WITH stored AS (
    SELECT index_name, doc_key, map_from_entries(pairs) AS texts
    FROM stored_documents JOIN declared_indexes ON starts_with(doc_key, key_prefix)
), entries AS (
    SELECT search_id, generate_subscripts(filters, 1) AS place, unnest(filters, max_depth := 2) FROM saved_searches
), searchable AS (
    SELECT name AS field, kind
    FROM (SELECT unnest(field_defs, max_depth := 2) FROM declared_indexes WHERE index_name = 'profile')
    WHERE kind IN ('numeric', 'tag') AND NOT noindex
), answerable AS (
    FROM saved_searches
    WHERE page_no >= 1 AND page_size BETWEEN 1 AND 10000 AND (kind = 'geo' OR kind = 'filter' AND entity = 'profile'
        AND search_id NOT IN (SELECT search_id FROM entries ANTI JOIN searchable USING (field, kind)))
), cells AS (
    SELECT doc_key, field, coalesce(string_split(texts[field], ','), []) AS tags,
        try_cast(regexp_extract(texts[field], '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS number
    FROM stored, searchable WHERE index_name = 'profile'
), failures AS (
    SELECT search_id, doc_key FROM entries JOIN cells USING (field)
    GROUP BY search_id, doc_key, field, IF(kind = 'numeric' AND NOT negate, 0, place)
    HAVING bool_or(negate != IF(kind = 'numeric',
        number BETWEEN coalesce(lo, '-inf') AND coalesce(hi, 'inf'),
        list_has_any(tags, [IF(term = '', 'NULL', term) FOR term IN coalesce(terms, [])]))) IS NOT TRUE
), points AS (
    SELECT doc_key, texts['name'] AS name,
        try_cast(split_part(texts['geo'], ',', 1) AS DOUBLE) AS x, try_cast(split_part(texts['geo'], ',', 2) AS DOUBLE) AS y
    FROM stored WHERE index_name = 'profile_places' AND abs(x) <= 180 AND abs(y) <= 90
), matches AS (
    FROM (
        SELECT search_id, doc_key, texts['name'] AS name FROM answerable, stored
        WHERE kind = 'filter' AND index_name = 'profile'
    ) ANTI JOIN failures USING (search_id, doc_key)
    UNION ALL
    SELECT search_id, doc_key, name FROM answerable, points
    WHERE kind = 'geo' AND abs(lon) <= 180 AND abs(lat) <= 90
        AND 2 * 6371008.8 * asin(sqrt(least(1, sin(radians(lat - y) / 2) ** 2
            + abs(cos(radians(lat)) * cos(radians(y))) * sin(radians(lon - x) / 2) ** 2)))
            <= radius * CASE unit WHEN 'm' THEN 1 WHEN 'km' THEN 1000 WHEN 'mi' THEN 1609.344 WHEN 'ft' THEN 0.3048 END
), answers AS (
    SELECT search_id, list(doc_key ORDER BY doc_key) AS keys, list(name ORDER BY doc_key) AS names
    FROM matches GROUP BY search_id
)
SELECT search_id, coalesce(len(keys), 0) AS total,
    coalesce(keys[(page_no::BIGINT - 1) * page_size + 1 : page_no::BIGINT * page_size], []) AS page_keys,
    coalesce(names[(page_no::BIGINT - 1) * page_size + 1 : page_no::BIGINT * page_size], []) AS page_names
FROM answerable LEFT JOIN answers USING (search_id)
