SELECT post_id, title, posts.profile_id, author.profile_id IS NOT NULL AS author_found, author.name AS author_name,
    author.soft_delete != 0 AS author_deleted, city AS author_city, inviter.name AS inviter_name
FROM posts
LEFT JOIN profiles author ON author.profile_id = posts.profile_id
LEFT JOIN addresses ON addresses.address_id = author.address_id
LEFT JOIN profiles inviter ON inviter.profile_id = author.invited_by
WHERE posts.soft_delete = 0 AND status IN ('flagged', 'archived')
