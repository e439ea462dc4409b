SELECT profile_id, row_number() OVER (ORDER BY age DESC, profile_id DESC) AS pos, count(*) OVER () AS total,
    name, age, balance, login_count, line1, city
FROM profiles LEFT JOIN addresses USING (address_id)
WHERE soft_delete = 0 AND age BETWEEN 25 AND 45
    AND list_has_any(regexp_extract_all(lower(coalesce(name, '')), '\S+'), ['maruvel', 'odrane'])
    AND date_trunc('second', created_at) BETWEEN '2022-06-01' AND '2025-01-01'
QUALIFY pos <= 100
