WITH entities AS (
    SELECT index_name AS entity, entity_columns, field_defs FROM declared_indexes WHERE entity_columns IS NOT NULL
), entries AS (
    SELECT search_id, entity, unnest(filters) AS entry, generate_subscripts(filters, 1) AS place FROM saved_searches
), checked AS (
    SELECT search_id, place, entry.field AS field_name, CASE
        WHEN NOT list_contains(entity_columns, entry.field) THEN 'unknown_field'
        WHEN NOT list_contains([f.name FOR f IN field_defs], entry.field) THEN 'not_indexed'
        WHEN [f.kind FOR f IN field_defs IF f.name = entry.field] != [entry.kind] THEN 'wrong_kind'
    END AS fault
    FROM entries JOIN entities USING (entity)
), faults AS (
    SELECT * FROM checked WHERE fault IS NOT NULL QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY place) = 1
)
SELECT search_id, CASE
    WHEN entity NOT IN (SELECT entity FROM entities) THEN 'not_searchable'
    WHEN fault IS NOT NULL THEN fault
    WHEN kind = 'prefix' AND NOT regexp_matches(coalesce(query_text, ''), '\S\S|[^\x00-\x7f]') THEN 'prefix_too_short'
    WHEN page_no IS NULL OR page_size IS NULL THEN 'missing_page'
    WHEN page_size > 10000 THEN 'page_too_large'
    ELSE 'ok'
END AS verdict, field_name
FROM saved_searches LEFT JOIN faults USING (search_id)
