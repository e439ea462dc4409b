WITH stored_index AS (
    SELECT key_prefix, coalesce(IF(checkpoint_age_s < 86400, checkpoint_id, 0), 0) AS done
    FROM stored_indexes WHERE index_name = 'address'
), old AS (
    SELECT doc_key, map_from_entries(pairs) AS f FROM stored_documents
    WHERE starts_with(doc_key, (SELECT key_prefix FROM stored_index))
), new AS (
    SELECT (SELECT key_prefix FROM stored_index) || address_id AS doc_key,
        coalesce(line1, 'NULL') AS line1, coalesce(city, 'NULL') AS city
    FROM addresses WHERE address_id > (SELECT done FROM stored_index)
)
SELECT doc_key, coalesce(new.line1, f['line1']) AS line1, coalesce(new.city, f['city']) AS city,
    list_unique(coalesce(map_keys(f), []) || IF(new.city IS NULL, [], ['id', 'line1', 'city']))::INT AS field_count,
    new.city IS NOT NULL AS rewritten
FROM old FULL JOIN new USING (doc_key)
