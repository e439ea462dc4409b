WITH decoded AS (
    SELECT *,
        CASE
            WHEN starts_with(renews_on, '0001-01-01') THEN 0
            WHEN regexp_full_match(renews_on, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?')
                THEN epoch(try_cast(renews_on AS TIMESTAMP))::BIGINT
        END AS renews_s,
        CASE
            WHEN coalesce(circle_refs, '') IN ('', 'NULL') THEN []
            WHEN json_type(try_cast(circle_refs AS JSON)) = 'ARRAY'
                THEN [id::BIGINT FOR id IN json_extract(circle_refs, '$[*].ID') IF json_type(id) LIKE '%BIGINT']
        END AS circle_ids
    FROM profiles
)
SELECT left(sha256('profile'), 5) || ':' || profile_id AS doc_key, profile_id, nullif(name, 'NULL') AS name,
    regexp_replace(regexp_replace(nullif(bio, 'NULL'), '"$', ''), '^"', '') AS bio,
    age, points, balance, tier, skills, newsletter, epoch(date_trunc('second', last_seen_at))::BIGINT AS last_seen_s,
    renews_s, circle_ids, soft_delete != 0 AS deleted
FROM decoded
WHERE coalesce(age, 0) <= 2147483647 AND points <= 2147483647 AND circle_ids IS NOT NULL
    AND (coalesce(renews_on, 'NULL') = 'NULL' OR renews_s IS NOT NULL)
