WITH computed AS (
    SELECT *, (rating IS NOT NULL)::INT AS has_rating, points / nullif(login_count, 0) AS points_per_login
    FROM profiles WHERE soft_delete = 0
)
SELECT profile_id, row_number() OVER (ORDER BY has_rating DESC, tier, points_per_login DESC, profile_id) AS pos,
    name, tier, rating, has_rating, points_per_login
FROM computed WHERE points_per_login >= 2
QUALIFY pos BETWEEN 41 AND 80
