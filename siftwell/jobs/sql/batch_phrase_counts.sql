WITH spaced AS (
    SELECT title, body,
        regexp_replace(' ' || lower(coalesce(title, '')) || ' ', '\s+', ' ', 'g') AS t,
        regexp_replace(' ' || lower(coalesce(body, '')) || ' ', '\s+', ' ', 'g') AS b
    FROM posts WHERE soft_delete = 0
), phrases AS (
    SELECT search_id, query_text = '' AS wants_null,
        nullif(regexp_replace(' ' || lower(query_text) || ' ', '\s+', ' ', 'g'), ' ') AS phrase
    FROM saved_searches WHERE kind = 'phrase'
)
SELECT search_id,
    (SELECT count(*) FROM spaced WHERE IF(wants_null, title IS NULL, contains(t, phrase))) AS in_title,
    (SELECT count(*) FROM spaced WHERE IF(wants_null, body IS NULL, contains(b, phrase))) AS in_body,
    (
        SELECT count(*) FROM spaced
        WHERE IF(wants_null, title IS NULL OR body IS NULL, contains(t, phrase) OR contains(b, phrase))
    ) AS total
FROM phrases
