WITH stored AS (
    SELECT (SELECT key_prefix FROM declared_indexes WHERE index_name = 'post') || post_id AS doc_key,
        date_trunc('second', published_at) AS published,
        [t FOR t IN flatten([string_split(coalesce(nullif(tag, ''), 'NULL'), ',') FOR tag IN coalesce(tags, [NULL])]) IF t != ''] AS tags
    FROM posts WHERE soft_delete = 0
), wanted (search_name, page, size) AS (
    VALUES ('any', 1, 100), ('all', 2, 10), ('null_tag', 1, 50), ('far', 5000, 10000)
), matches AS (
    SELECT search_name, doc_key, tags,
        row_number() OVER (PARTITION BY search_name ORDER BY published DESC NULLS LAST, doc_key DESC) AS pos
    FROM stored, wanted
    WHERE CASE search_name
        WHEN 'any' THEN list_has_any(tags, ['sci-fi', 'open source'])
        WHEN 'all' THEN list_has_all(tags, ['howto', 'travel']) AND NOT list_contains(tags, 'spam')
        WHEN 'null_tag' THEN list_contains(tags, 'NULL')
        ELSE list_contains(tags, 'news')
    END
)
SELECT w.search_name, pos, doc_key, tags, (SELECT count(*) FROM matches a WHERE a.search_name = w.search_name) AS total
FROM wanted w LEFT JOIN matches m ON w.search_name = m.search_name AND (pos - 1) // size + 1 = page
