WITH stored AS (
    SELECT doc_key, map_from_entries(pairs) AS f FROM stored_documents
    WHERE starts_with(doc_key, (SELECT key_prefix FROM stored_indexes WHERE index_name = 'profile'))
)
SELECT doc_key, try_cast(regexp_extract(split_part(doc_key, ':', 2), '^\d+$') AS BIGINT) AS profile_id,
    nullif(f['name'], 'NULL') AS name, nullif(f['channel'], 'NULL') AS channel,
    nullif(try_cast(regexp_extract(f['age'], '^[+-]?\d+$') AS BIGINT), -9223372036854775807) AS age,
    nullif(try_cast(regexp_extract(f['points'], '^[+-]?\d+$') AS BIGINT), -9223372036854775807) AS points,
    nullif(try_cast(regexp_extract(f['balance'], '^[\d.eE+-]+$') AS DOUBLE), -9223372036854775807) AS balance,
    make_timestamp(
        1000000 * nullif(try_cast(regexp_extract(f['created_at'], '^[+-]?\d+$') AS BIGINT), -9223372036854775807)
    ) AS created_at,
    CASE f['newsletter'] WHEN 'true' THEN true WHEN 'false' THEN false END AS newsletter,
    CASE f['soft_delete'] WHEN 'true' THEN true WHEN 'false' THEN false END AS deleted,
    [entry[2:]::BIGINT FOR entry IN string_split(f['circle_refs'], ' ')
        IF regexp_full_match(entry, 'e\d+')] AS circle_ids
FROM stored
