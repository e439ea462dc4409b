SELECT tier, lang, count(*) AS posts, count(DISTINCT profile_id) AS authors, sum(view_count)::BIGINT AS total_views,
    first(post_id ORDER BY view_count DESC, post_id DESC) AS top_post_id
FROM posts JOIN profiles USING (profile_id) JOIN addresses USING (address_id)
WHERE posts.soft_delete = 0 AND profiles.soft_delete = 0 AND status != 'draft'
    AND list_has_any(regexp_extract_all(lower(coalesce(body, '')), '\S+'), ['river', 'market'])
    AND abs(lon) <= 180 AND abs(lat) <= 90
    AND 2 * 6371008.8 * asin(sqrt(least(1, sin(radians(lat - 47.25) / 2) ** 2
        + cos(radians(lat)) * cos(radians(47.25)) * sin(radians(lon - 12.5) / 2) ** 2))) <= 100000
GROUP BY tier, lang
