WITH matches AS (
    SELECT * FROM posts
    WHERE soft_delete = 0 AND 'garden' IN regexp_extract_all(lower(concat_ws(' ', title, body)), '\S+')
), facets AS (
    SELECT 'status' AS facet, status AS facet_value FROM matches
    UNION ALL SELECT 'lang', lang FROM matches
    UNION ALL SELECT 'year', strftime(published_at, '%Y') FROM matches
    UNION ALL SELECT 'tag', unnest(list_distinct([nullif(tag, '') FOR tag IN tags])) FROM matches
)
SELECT facet, row_number() OVER (PARTITION BY facet ORDER BY count(*) DESC, facet_value NULLS FIRST) AS pos,
    facet_value, count(*) AS posts, (SELECT count(*) FROM matches) AS total
FROM facets GROUP BY facet, facet_value
QUALIFY pos <= 10
