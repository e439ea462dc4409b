SELECT left(sha256('post'), 5) || ':' || post_id AS doc_key,
    coalesce(profile_id, -9223372036854775807)::VARCHAR AS profile_id,
    view_count::VARCHAR AS view_count,
    coalesce(epoch(date_trunc('second', published_at))::BIGINT, -9223372036854775807)::VARCHAR AS published_at,
    coalesce(regexp_replace(title, '[!-/:-@\[-^`{-~]|^_$', '\\\0', 'g'), 'NULL') AS title,
    coalesce(regexp_replace(lang, '[!-/:-@\[-^`{-~]|^_$', '\\\0', 'g'), 'NULL') AS lang,
    IF(tags IS NULL, 'NULL', coalesce(array_to_string([
        coalesce(regexp_replace(nullif(tag, ''), '[!-/:-@\[-^`{-~]|^_$', '\\\0', 'g'), 'NULL') FOR tag IN tags
    ], ','), '')) AS tags
FROM posts WHERE soft_delete = 0
