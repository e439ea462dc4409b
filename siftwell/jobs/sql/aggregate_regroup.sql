WITH authors AS (
    SELECT profile_id, count(DISTINCT date_trunc('month', published_at)) AS active_months
    FROM posts WHERE soft_delete = 0 AND profile_id IS NOT NULL AND published_at IS NOT NULL GROUP BY profile_id
)
SELECT active_months, count(*) AS authors, min(profile_id) AS first_author FROM authors GROUP BY active_months
