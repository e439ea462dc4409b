SELECT profile_id, list_sort(list_distinct(list(lang))) AS langs,
    list_sort(list_distinct(list(view_count))) AS view_counts,
        string_agg(DISTINCT status, ',' ORDER BY status) AS statuses
FROM posts WHERE soft_delete = 0 AND profile_id IS NOT NULL
GROUP BY profile_id
