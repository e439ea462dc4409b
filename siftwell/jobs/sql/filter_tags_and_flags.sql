SELECT * FROM (
    SELECT unnest([
        IF(tier IN ('pro', 'team'), 'tier_any', NULL),
        IF(tier = 'pro', 'tier_twice', NULL),
        IF(channel IS NULL OR channel = 'walk-in', 'channel_any', NULL),
        IF(channel IS NULL OR channel NOT IN ('web', 'app'), 'channel_none', NULL),
        IF(channel != 'web', 'channel_none_null', NULL),
        IF(newsletter, 'newsletter_true', NULL),
        IF(NOT newsletter, 'newsletter_false', NULL),
        IF(NOT verified, 'unverified', NULL)
    ]) AS filter_name, profile_id
    FROM profiles WHERE soft_delete = 0
) WHERE filter_name IS NOT NULL
