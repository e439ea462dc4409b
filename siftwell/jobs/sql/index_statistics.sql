WITH defined AS (
    SELECT * FROM stored_indexes SEMI JOIN declared_indexes USING (index_name)
), fields AS (
    SELECT index_name, unnest(field_defs, recursive := true) FROM defined
), owned AS (
    SELECT index_name, stop_words, doc_key, pairs FROM defined JOIN stored_documents ON starts_with(doc_key, key_prefix)
), cells AS (
    SELECT * FROM (SELECT index_name, stop_words, doc_key, unnest(pairs, recursive := true) FROM owned)
    JOIN fields USING (index_name, name)
), failed AS (
    SELECT DISTINCT index_name, doc_key FROM cells
    WHERE kind = 'numeric' AND try_cast(regexp_extract(value, '^[\d.eE+-]+$') AS DOUBLE) IS NULL
), counted AS (
    SELECT index_name, count(*) AS num_docs,
        max(try_cast(regexp_extract(map_from_entries(pairs)['id'], '^[+-]?\d+$') AS BIGINT)) AS max_id
    FROM owned ANTI JOIN failed USING (index_name, doc_key) GROUP BY ALL
), occurring AS (
    SELECT index_name, stop_words, doc_key, name, unnest(regexp_extract_all(lower(coalesce(value, '')), '\S+')) AS term
    FROM cells ANTI JOIN failed USING (index_name, doc_key)
    WHERE kind = 'text' AND NOT noindex AND value != 'NULL'
), terms AS (
    SELECT index_name, count(DISTINCT term) AS terms, count(DISTINCT (doc_key, name, term)) AS records, count(*) AS hits
    FROM occurring WHERE NOT list_contains(coalesce(stop_words, []), term) GROUP BY ALL
)
SELECT index_name, coalesce(counted.num_docs, 0) AS num_docs,
    (SELECT count(*) FROM failed WHERE failed.index_name = defined.index_name) AS failures, max_id,
    coalesce(terms, 0) AS num_terms, coalesce(records, 0) AS num_records,
    coalesce(records, 0) // counted.num_docs AS records_per_doc, hits / records AS offsets_per_record
FROM defined LEFT JOIN counted USING (index_name) LEFT JOIN terms USING (index_name)
