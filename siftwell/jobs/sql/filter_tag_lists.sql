SELECT * FROM (
    SELECT unnest([
        IF(list_has_any(tags, ['sci-fi', 'open source']), 'any', NULL),
        IF(list_has_all(tags, ['howto', 'travel']), 'all', NULL),
        IF(tags IS NULL OR NOT list_has_any(tags, ['spam', 'review']), 'none', NULL),
        IF(list_has_any(tags, ['news', 'q&a']) AND NOT list_contains(tags, 'spam'), 'mixed', NULL),
        IF(tags IS NULL OR list_count(tags) < len(tags) OR list_contains(tags, ''), 'null_tag', NULL)
    ]) AS filter_name, post_id
    FROM posts WHERE soft_delete = 0
) WHERE filter_name IS NOT NULL
