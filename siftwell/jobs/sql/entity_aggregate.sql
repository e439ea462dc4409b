SELECT age, row_number() OVER (ORDER BY round(sum(balance), 2) DESC, age) AS pos, count(*) AS profiles,
    sum(balance) AS total_balance, count(*) OVER () AS total_groups
FROM profiles WHERE soft_delete = 0 AND age BETWEEN 21 AND 60
GROUP BY age HAVING count(*) >= 2
QUALIFY pos <= 25
