WITH stored AS (
    SELECT map_from_entries(pairs) AS f FROM stored_documents
    WHERE starts_with(doc_key, (SELECT key_prefix FROM declared_indexes WHERE index_name = 'profile'))
), typed AS (
    SELECT try_cast(regexp_extract(f['age'], '^[\d.eE+-]+$') AS DOUBLE) AS age,
        nullif(try_cast(regexp_extract(f['balance'], '^[\d.eE+-]+$') AS DOUBLE), -9223372036854775807) AS balance
    FROM stored
    WHERE regexp_matches(lower(f['name']), '(^|[ \t-\r])ma')
        AND NOT list_contains(string_split(coalesce(f['tier'], ''), ','), 'staff')
)
SELECT floor(age / 10)::BIGINT * 10 AS decade, count(*) AS documents, avg(balance) AS avg_balance
FROM typed WHERE age BETWEEN 20 AND 59 GROUP BY decade
