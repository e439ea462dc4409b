SELECT left(sha256('post'), 5) || ':' || post_id AS doc_key, post_id, profile_id,
    regexp_extract_all(lower(coalesce(title, '')), '\S+') AS title_tokens,
    regexp_extract_all(lower(coalesce(body, '')), '\S+') AS body_tokens,
    [nullif(tag, '') FOR tag IN coalesce(tags, [])] AS tags, status, view_count,
    epoch(date_trunc('second', published_at))::BIGINT AS published_s
FROM posts WHERE soft_delete = 0
