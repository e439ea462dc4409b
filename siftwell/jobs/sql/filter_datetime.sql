WITH cut AS (
    SELECT *, date_trunc('second', last_seen_at) AS t, TIMESTAMP '2025-05-20 08:30:15' AS bound
    FROM profiles WHERE soft_delete = 0
)
SELECT * FROM (
    SELECT unnest([
        IF(t BETWEEN '2025-05-01' AND bound, 'between', NULL),
        IF(t = bound, 'eq', NULL),
        IF(t >= bound, 'ge', NULL),
        IF(t > bound, 'gt', NULL),
        IF(t IS NULL OR t <= bound, 'le', NULL),
        IF(t IS NULL OR t < bound, 'lt', NULL),
        IF(t IS NULL, 'is_null', NULL)
    ]) AS filter_name, profile_id, last_seen_at
    FROM cut
) WHERE filter_name IS NOT NULL
