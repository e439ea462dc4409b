SELECT * FROM (
    SELECT unnest([
        IF(rating BETWEEN 3.7 - e AND 4.2 + e, 'between', NULL),
        IF(rating BETWEEN 3.7 - e AND 3.7 + e OR rating BETWEEN 4.5 - e AND 4.5 + e, 'in', NULL),
        IF(rating >= 3.7 - e, 'ge', NULL),
        IF(rating > 3.7 + e, 'gt', NULL),
        IF(rating IS NULL OR rating <= 3.7 + e, 'le', NULL),
        IF(rating IS NULL OR rating < 3.7 - e, 'lt', NULL),
        IF(rating IS NULL, 'is_null', NULL)
    ]) AS filter_name, profile_id, rating
    FROM (SELECT *, 0.00001::DOUBLE AS e FROM profiles WHERE soft_delete = 0)
) WHERE filter_name IS NOT NULL
