SELECT doc_key, map_from_entries(pairs)['line1'] AS line1, map_from_entries(pairs)['city'] AS city,
    len(pairs)::INT AS field_count, false AS rebuilt
FROM stored_documents
WHERE NOT starts_with(doc_key, (SELECT key_prefix FROM declared_indexes WHERE index_name = 'address'))
UNION ALL
SELECT (SELECT key_prefix FROM declared_indexes WHERE index_name = 'address') || address_id,
    coalesce(line1, 'NULL'), coalesce(city, 'NULL'), 3, true
FROM addresses
