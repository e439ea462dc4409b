WITH bodies AS (
    SELECT post_id, status, view_count,
        [t FOR t IN regexp_extract_all(lower(coalesce(body, '')), '\S+') IF t NOT IN ('a', 'and', 'in', 'of', 'the', 'to')] AS tokens
    FROM posts WHERE soft_delete = 0
), searches AS (
    SELECT search_id, kind, page_no, page_size,
        [t FOR t IN regexp_extract_all(lower(coalesce(query_text, '')), '\S+') IF t NOT IN ('a', 'and', 'in', 'of', 'the', 'to')] AS words
    FROM saved_searches WHERE kind IN ('terms', 'phrase') AND page_no >= 1 AND page_size BETWEEN 1 AND 10000
), counts AS (
    SELECT post_id, term, len, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT post_id, len(tokens) AS len, unnest(tokens) AS term FROM bodies) GROUP BY post_id, term, len
), scores AS (
    SELECT search_id, post_id,
        sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len / mean))) AS score
    FROM (SELECT search_id, len(list_distinct(words)) AS needed, unnest(list_distinct(words)) AS term FROM searches)
        JOIN counts USING (term), (SELECT count(*) AS n, avg(len(tokens)) AS mean FROM bodies)
    GROUP BY ALL HAVING count(*) = max(needed)
), matches AS (
    SELECT search_id, post_id, score,
        row_number() OVER (PARTITION BY search_id ORDER BY round(score, 9) DESC, post_id) AS pos
    FROM scores JOIN searches USING (search_id) JOIN bodies USING (post_id)
    WHERE status = 'published' AND view_count > 9
        AND (kind = 'terms' OR contains(' ' || array_to_string(tokens, ' ') || ' ', ' ' || array_to_string(words, ' ') || ' '))
)
SELECT s.search_id, pos, post_id, score, (SELECT count(*) FROM matches a WHERE a.search_id = s.search_id) AS total
FROM searches s LEFT JOIN matches m ON s.search_id = m.search_id AND (pos - 1) // page_size + 1 = page_no
