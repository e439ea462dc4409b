SELECT tier, channel, verified, count(*) AS profiles, sum(balance) AS sum_balance, min(balance) AS min_balance,
    max(balance) AS max_balance, avg(balance) AS avg_balance, stddev_samp(balance) AS stddev_balance,
    sum(points)::BIGINT AS sum_points, min(karma) AS min_karma, avg(rating) AS avg_rating
FROM profiles WHERE soft_delete = 0
GROUP BY ALL
