WITH held AS (
    SELECT DISTINCT post_id, unnest(regexp_extract_all(lower(concat_ws(' ', title, body)), '[^\x20\x09-\x0D]+')) AS term
    FROM posts WHERE soft_delete = 0
), vocabulary AS (
    SELECT term, count(*) AS posts FROM held GROUP BY term
), patterns AS (
    SELECT DISTINCT pattern, trim(pattern, '%') AS word
    FROM (SELECT unnest(regexp_split_to_array(lower(query_text), '[^\p{L}*%]')) AS pattern FROM raw_searches)
    WHERE regexp_full_match(pattern, '\p{L}+\*|\*\p{L}+\*?|%\p{L}+%')
), shapes AS (
    SELECT pattern, unnest(IF(pattern = word, [replace(pattern, '*', '%')], flatten([
        [left(word, i) || '_' || word[i + 1:], left(word, i) || '_' || word[i + 2:], left(word, i) || word[i + 2:]]
        FOR i IN range(length(word) + 1)
    ]))) AS shape
    FROM patterns
), fitting AS (
    SELECT DISTINCT pattern, term, posts FROM shapes JOIN vocabulary ON term LIKE shape
), suggested AS (
    SELECT pattern, count(*) AS terms, list(term ORDER BY posts DESC, term)[:10] AS best FROM fitting GROUP BY pattern
), found AS (
    SELECT pattern, list_sort(list(DISTINCT post_id)) AS ids FROM fitting JOIN held USING (term) GROUP BY pattern
)
SELECT pattern, coalesce(terms, 0) AS terms, coalesce(best, []) AS suggestions,
    coalesce(len(ids), 0) AS total, coalesce(ids[:20], []) AS page_ids
FROM patterns LEFT JOIN suggested USING (pattern) LEFT JOIN found USING (pattern)
