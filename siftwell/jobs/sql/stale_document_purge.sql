SELECT doc_key, profile_id, map_from_entries(pairs)['name'] AS name, len(pairs)::INT AS field_count
FROM stored_documents JOIN profiles ON doc_key = 'profile_places:' || profile_id
WHERE soft_delete = 0
