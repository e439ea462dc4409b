SELECT profile_id, row_number() OVER (ORDER BY date_trunc('second', last_seen_at), profile_id) AS pos,
    count(*) OVER () AS total, name, renews_on, login_count
FROM profiles
WHERE soft_delete = 0 AND last_seen_at >= '2025-01-01'
    AND list_has_any([id::VARCHAR FOR id IN json_extract(try_cast(circle_refs AS JSON), '$[*].ID')], ['1', '2'])
QUALIFY pos <= 500
