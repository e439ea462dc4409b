WITH declared AS (
    SELECT index_name, unnest(field_defs, recursive := true) FROM declared_indexes
), stored AS (
    SELECT index_name, unnest(field_defs, recursive := true) FROM stored_indexes
), differences AS (
    SELECT index_name, unnest([
        IF(s.kind IS NULL, 'new field ', NULL),
        IF(d.kind IS NULL, 'unneeded field ', NULL),
        IF(d.kind != s.kind, 'different field type ', NULL),
        IF(d.kind = 'text' AND s.kind = 'text' AND d.weight IS DISTINCT FROM s.weight, 'different field weight ', NULL),
        IF(d.sortable != s.sortable, 'different field sortable ', NULL),
        IF(d.noindex != s.noindex, 'different field noindex ', NULL)
    ]) || name AS change
    FROM declared d FULL JOIN stored s USING (index_name, name)
    UNION ALL
    SELECT index_name, unnest([
        IF(d.key_prefix != s.key_prefix, 'different prefixes', NULL),
        IF(coalesce(d.stop_words, []) != coalesce(s.stop_words, []), 'different stop words', NULL),
        IF(coalesce(nullif(d.default_score, 0), 1) != s.default_score, 'different default score', NULL)
    ])
    FROM declared_indexes d JOIN stored_indexes s USING (index_name)
), listed AS (
    SELECT index_name, list(change ORDER BY change) AS changes FROM differences WHERE change IS NOT NULL GROUP BY ALL
), sized AS (
    SELECT index_name, (SELECT count(*) FROM stored_documents WHERE starts_with(doc_key, key_prefix)) AS documents
    FROM stored_indexes
)
SELECT index_name, 'create' AS action, ['new index'] AS changes, 0::BIGINT AS documents
FROM declared_indexes ANTI JOIN stored_indexes USING (index_name)
UNION ALL
SELECT index_name, 'drop', [], documents FROM sized ANTI JOIN declared_indexes USING (index_name)
UNION ALL
SELECT index_name, 'rebuild', changes, documents
FROM sized JOIN listed USING (index_name) SEMI JOIN declared_indexes USING (index_name)
