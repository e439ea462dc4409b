SELECT * FROM (
    SELECT unnest([
        IF(karma IN (-2, 0, 7), 'karma_in', NULL),
        IF(karma IS NULL OR karma NOT IN (-2, 0, 7), 'karma_not_in', NULL),
        IF(karma IS NULL, 'karma_null', NULL),
        IF(karma IS NOT NULL, 'karma_not_null', NULL),
        IF(age IN (30, 31, 45), 'age_in', NULL),
        IF(age IS NULL, 'age_null', NULL),
        IF(true, 'no_values', NULL),
        IF(invited_by = (SELECT min(profile_id) FROM profiles), 'ref_in', NULL),
        IF(address_id IS NULL, 'ref_null', NULL)
    ]) AS filter_name, profile_id, karma, age
    FROM profiles WHERE soft_delete = 0
) WHERE filter_name IS NOT NULL
