WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY date_trunc('second', published_at) DESC NULLS LAST,
        post_id DESC) - 1 AS before
    FROM posts WHERE soft_delete = 0 AND status = 'published'
)
SELECT post_id, before // 1000 + 1 AS page_no, (before % 1000 + 1)::INT AS pos_in_page, published_at, title,
    count(*) OVER () AS total
FROM ranked
