WITH filters (filter_name) AS (
    VALUES ('all'), ('tagged')
), scopes AS (
    SELECT filter_name, unnest(['entity', 'with_deleted', 'by_index']) AS scope FROM filters
)
SELECT 'profile' AS entity, filter_name, scope, (
    SELECT count(*) FROM profiles
    WHERE (soft_delete = 0 OR scope != 'entity') AND (filter_name = 'all' OR tier IN ('pro', 'team'))
) AS total
FROM scopes
UNION ALL
SELECT 'post', filter_name, scope, (
    SELECT count(*) FROM posts WHERE soft_delete = 0 AND (filter_name = 'all' OR status = 'published')
)
FROM scopes
