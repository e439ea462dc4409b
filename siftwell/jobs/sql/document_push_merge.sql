WITH settings AS (
    SELECT doc_key, NULL::BIGINT AS push_id, 0 AS place, unnest(pairs) AS pair FROM stored_documents
    UNION ALL
    SELECT doc_key, push_id, generate_subscripts(pairs, 1), unnest(pairs) FROM document_pushes WHERE op != 'delete'
), deletes AS (
    SELECT doc_key, max(push_id) AS deleted_by FROM document_pushes WHERE op = 'delete' GROUP BY doc_key
)
SELECT doc_key, pair.name AS field_name, pair.value AS field_value, push_id
FROM settings LEFT JOIN deletes USING (doc_key)
WHERE deleted_by IS NULL OR push_id > deleted_by
QUALIFY row_number() OVER (PARTITION BY doc_key, pair.name ORDER BY push_id DESC NULLS LAST, place DESC) = 1
