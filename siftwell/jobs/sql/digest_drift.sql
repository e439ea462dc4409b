WITH stored AS (
    SELECT doc_key, map_from_entries(pairs) AS f FROM stored_documents
    WHERE starts_with(doc_key, (SELECT key_prefix FROM stored_indexes WHERE index_name = 'profile'))
), expected AS (
    SELECT (SELECT key_prefix FROM stored_indexes WHERE index_name = 'profile') || profile_id AS doc_key, *
    FROM profiles
), compared AS (
    SELECT doc_key, IF(f IS NULL, 'missing', IF(profile_id IS NULL, 'extra', 'changed')) AS state, [
        IF(try_cast(f['age'] AS DECIMAL(38, 10)) = coalesce(age, -9223372036854775807), NULL, 'age'),
        IF(try_cast(f['balance'] AS DOUBLE) = balance, NULL, 'balance'),
        IF(f['name'] = coalesce(name, 'NULL'), NULL, 'name'),
        IF(try_cast(f['points'] AS DECIMAL(38, 10)) = points, NULL, 'points'),
        IF(f['soft_delete'] = IF(soft_delete = 0, 'false', 'true'), NULL, 'soft_delete'),
        IF(f['tier'] = tier, NULL, 'tier')
    ] AS verdicts
    FROM expected FULL JOIN stored USING (doc_key)
)
SELECT doc_key, state, [name FOR name IN verdicts IF name IS NOT NULL AND state = 'changed'] AS changed_fields
FROM compared WHERE state != 'changed' OR list_count(verdicts) > 0
