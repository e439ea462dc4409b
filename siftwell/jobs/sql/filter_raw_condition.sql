SELECT profile_id, age, points, balance, karma, rating
FROM profiles
WHERE soft_delete = 0 AND (age IS NULL OR age <= 45) AND (points > 10 * login_count OR balance < 0) AND karma < rating
