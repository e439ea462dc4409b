WITH sorted AS (
    SELECT tier, count(*) AS profiles, list(balance ORDER BY balance) AS balances,
        list(age ORDER BY age) FILTER (age IS NOT NULL) AS ages
    FROM profiles WHERE soft_delete = 0 GROUP BY tier
)
SELECT tier, profiles,
    balances[ceil(0.25 * profiles)::BIGINT] AS balance_p25,
    balances[ceil(0.5 * profiles)::BIGINT] AS balance_p50,
    balances[ceil(0.75 * profiles)::BIGINT] AS balance_p75,
    balances[ceil(0.95 * profiles)::BIGINT] AS balance_p95,
    ages[ceil(0.5 * len(ages))::BIGINT] AS age_p50
FROM sorted
