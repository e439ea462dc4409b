SELECT * FROM (
    SELECT unnest([
        IF(n LIKE '% que%' AND n LIKE '% mar%', 'two_words', NULL),
        IF(n LIKE '% odr%', 'short_dropped', NULL),
        IF(contains(n, ' ' || chr(233)), 'two_bytes', NULL),
        IF(n LIKE '% mar%', 'shared', NULL),
        IF((n LIKE '% tes%' AND n LIKE '% dun%') OR n LIKE '% vel%', 'any_value', NULL)
    ]) AS search_name, profile_id, name
    FROM (SELECT *, regexp_replace(' ' || lower(name), '\s', ' ', 'g') AS n FROM profiles WHERE soft_delete = 0)
) WHERE search_name IS NOT NULL
