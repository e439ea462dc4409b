WITH split AS (
    SELECT *,
        regexp_extract_all(lower(coalesce(title, '')), '\S+') AS t,
        regexp_extract_all(lower(coalesce(body, '')), '\S+') AS b
    FROM posts WHERE soft_delete = 0
), hits AS (
    SELECT * FROM (SELECT post_id, unnest(b) AS word, generate_subscripts(b, 1) AS place FROM split)
    WHERE word IN ('river', 'lantern', 'harbor')
), recent AS (
    SELECT *,
        max(IF(word = 'river', place, NULL)) OVER earlier AS river,
        max(IF(word = 'lantern', place, NULL)) OVER earlier AS lantern,
        max(IF(word = 'harbor', place, NULL)) OVER earlier AS harbor
    FROM hits WINDOW earlier AS (PARTITION BY post_id ORDER BY place)
), chains AS (
    SELECT *, max(IF(word = 'lantern', river, NULL)) OVER (PARTITION BY post_id ORDER BY place) AS start FROM recent
), gaps AS (
    SELECT post_id,
        min(place - least(river, lantern, harbor) - 2) FILTER (river + lantern + harbor IS NOT NULL)::INT AS any_order,
        min(place - start - 2) FILTER (word = 'harbor')::INT AS in_order
    FROM chains GROUP BY post_id
)
SELECT 'slop_0' AS search_name, post_id, any_order AS gap FROM gaps WHERE any_order = 0
UNION ALL SELECT 'slop_3', post_id, any_order FROM gaps WHERE any_order <= 3
UNION ALL SELECT 'ordered_slop_2', post_id, in_order FROM gaps WHERE in_order <= 2
UNION ALL SELECT 'ordered', post_id, in_order FROM gaps WHERE in_order IS NOT NULL
