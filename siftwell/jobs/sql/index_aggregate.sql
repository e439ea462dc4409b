WITH stored AS (
    SELECT doc_key, map_from_entries(pairs) AS f FROM stored_documents
    WHERE starts_with(doc_key, (SELECT key_prefix FROM stored_indexes WHERE index_name = 'profile'))
), grouped AS (
    SELECT nullif(f['tier'], 'NULL') AS tier, nullif(f['channel'], 'NULL') AS channel, count(*) AS documents,
        count(*) FILTER (f['soft_delete'] = 'true') AS flagged,
        sum(nullif(try_cast(regexp_extract(f['balance'], '^[\d.eE+-]+$') AS DOUBLE),
            -9223372036854775807)) AS total_balance,
        avg(nullif(try_cast(regexp_extract(f['age'], '^[\d.eE+-]+$') AS DOUBLE), -9223372036854775807)) AS avg_age
    FROM stored GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY documents DESC, tier NULLS FIRST, channel NULLS FIRST) AS pos, * FROM grouped
QUALIFY pos <= 20
