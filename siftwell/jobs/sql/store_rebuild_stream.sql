WITH owner AS (
    SELECT key_prefix, [f.name FOR f IN field_defs] AS names FROM declared_indexes WHERE index_name = 'address'
), rebuilt AS (
    SELECT doc_key, pairs FROM stored_documents, owner WHERE NOT starts_with(doc_key, key_prefix)
    UNION ALL
    SELECT key_prefix || address_id, [pair FOR pair IN [
        {name: 'id', value: address_id::VARCHAR},
        {name: 'line1', value: coalesce(line1, 'NULL')},
        {name: 'city', value: coalesce(city, 'NULL')}
    ] IF list_contains(names, pair.name)]
    FROM addresses, owner
)
FROM (WITH stored_documents AS (FROM rebuilt) FROM (${store_change_stream}))
