SELECT * FROM (
    SELECT unnest([
        IF(karma BETWEEN -3 AND 4, 'karma_between', NULL),
        IF(karma >= 5, 'karma_ge', NULL),
        IF(karma > 5, 'karma_gt', NULL),
        IF(karma IS NULL OR karma <= -1, 'karma_le', NULL),
        IF(karma IS NULL OR karma < -1, 'karma_lt', NULL)
    ]) AS filter_name, profile_id, karma AS tested
    FROM profiles WHERE soft_delete = 0
) WHERE filter_name IS NOT NULL
UNION ALL
SELECT * FROM (
    SELECT unnest([
        IF(age BETWEEN 30 AND 39, 'age_between', NULL),
        IF(age >= 50, 'age_ge', NULL),
        IF(age > 50, 'age_gt', NULL),
        IF(age IS NULL OR age <= 25, 'age_le', NULL),
        IF(age IS NULL OR age < 25, 'age_lt', NULL)
    ]) AS filter_name, profile_id, age
    FROM profiles WHERE soft_delete = 0
) WHERE filter_name IS NOT NULL
