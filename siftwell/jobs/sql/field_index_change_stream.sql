WITH changed AS (${store_change_stream})
FROM (
    WITH stored_documents AS (
        SELECT doc_key, list({name: field_name, value: field_value}) AS pairs FROM changed GROUP BY doc_key
    )
    FROM (${field_index_search})
)
