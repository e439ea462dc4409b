WITH typed AS (
    SELECT DISTINCT search_id, unnest(regexp_extract_all(lower(coalesce(query_text, '')), '\S+')) AS prefix
    FROM saved_searches WHERE kind = 'prefix'
), wanted AS (
    SELECT *, count(*) OVER (PARTITION BY search_id) AS needed FROM typed WHERE strlen(prefix) >= 2
), words AS (
    SELECT profile_id, name, points, unnest(regexp_extract_all(lower(coalesce(name, '')), '\S+')) AS word
    FROM profiles WHERE soft_delete = 0
), matches AS (
    SELECT search_id, profile_id, name, points FROM wanted JOIN words ON starts_with(word, prefix)
    GROUP BY ALL HAVING count(DISTINCT prefix) = max(needed)
)
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY points DESC, profile_id DESC) AS pos,
    profile_id, name, count(*) OVER (PARTITION BY search_id) AS total
FROM matches
QUALIFY pos <= 10
