WITH places AS (
    SELECT profile_id,
        row_number() OVER (ORDER BY age NULLS FIRST, profile_id) AS age_up,
        row_number() OVER (ORDER BY age DESC NULLS LAST, profile_id DESC) AS age_down,
        row_number() OVER (ORDER BY name NULLS FIRST, profile_id) AS name_up,
        row_number() OVER (ORDER BY profile_id) AS unsorted,
        row_number() OVER (ORDER BY balance DESC NULLS LAST, profile_id DESC) AS deep
    FROM profiles WHERE soft_delete = 0
), ranked AS (
    SELECT * FROM places UNPIVOT (pos FOR search_name IN (age_up, age_down, name_up, unsorted, deep))
), wanted (search_name, page, size) AS (
    VALUES ('age_up', 2, 25), ('age_down', 3, 25), ('name_up', 1, 10000), ('unsorted', 2, 50), ('deep', 150, 100)
)
SELECT wanted.search_name, pos, profile_id, (SELECT count(*) FROM places) AS total
FROM wanted LEFT JOIN ranked ON wanted.search_name = ranked.search_name AND (pos - 1) // size + 1 = page
