WITH stored AS (
    SELECT doc_key, map_from_entries(pairs) AS f FROM stored_documents
    WHERE starts_with(doc_key, (SELECT key_prefix FROM stored_indexes WHERE index_name = 'profile'))
), numbers AS (
    SELECT *, try_cast(regexp_extract(f['age'], '^[+-]?\d+$') AS BIGINT) AS stored_age,
        try_cast(regexp_extract(f['balance'], '^[\d.eE+-]+$') AS DOUBLE) AS stored_balance
    FROM stored
)
SELECT doc_key, row_number() OVER (ORDER BY stored_balance DESC NULLS LAST, doc_key DESC) AS pos,
    count(*) OVER () AS total, nullif(f['name'], 'NULL') AS name, nullif(stored_age, -9223372036854775807) AS age,
    nullif(stored_balance, -9223372036854775807) AS balance, nullif(f['bio'], 'NULL') AS bio
FROM numbers WHERE f['tier'] IN ('plus', 'pro') AND stored_age <= 30
QUALIFY pos <= 200
