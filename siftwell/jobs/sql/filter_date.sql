WITH cut AS (
    SELECT *, date_trunc('second', trial_ends_at) AS t, TIMESTAMP '2025-03-15' AS bound
    FROM profiles WHERE soft_delete = 0
)
SELECT * FROM (
    SELECT unnest([
        IF(t BETWEEN '2025-03-12' AND bound, 'between', NULL),
        IF(t = bound, 'eq', NULL),
        IF(t >= bound, 'ge', NULL),
        IF(t > bound, 'gt', NULL),
        IF(t IS NULL OR t <= bound, 'le', NULL),
        IF(t IS NULL OR t < bound, 'lt', NULL),
        IF(t IS NULL, 'is_null', NULL),
        IF(t IS NULL OR t != bound, 'ne', NULL),
        IF(t IS NOT NULL, 'not_null', NULL)
    ]) AS filter_name, profile_id, trial_ends_at
    FROM cut
) WHERE filter_name IS NOT NULL
