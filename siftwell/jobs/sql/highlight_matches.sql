SELECT post_id,
    IF(title = '', '', array_to_string([
        IF(lower(piece) IN ('lantern', 'harbor'), '<b>' || piece || '</b>', piece)
        FOR piece IN regexp_extract_all(title, '\S+|\s')
    ], '')) AS title_marked,
    IF(body = '', '', array_to_string([
        IF(lower(piece) IN ('lantern', 'harbor'), '[[' || piece || ']]', piece)
        FOR piece IN regexp_extract_all(body, '\S+|\s')
    ], '')) AS body_marked
FROM posts
WHERE soft_delete = 0 AND list_has_all(regexp_extract_all(lower(concat_ws(' ', title, body)), '\S+'),
    ['lantern', 'harbor'])
