SELECT scheme, category, claim_month,
    sum(total_paid) AS total_paid,
    sum(total_claim_lines)::BIGINT AS total_claims,
    sum(total_paid) / nullif(sum(total_claim_lines), 0) AS paid_per_claim
FROM (
    SELECT *, unnest(['service_category', 'code_family']) AS scheme,
        unnest([service_category, code_family]) AS category
    FROM family_claims
)
WHERE claim_month < (SELECT max(claim_month) FROM purged_claims)
GROUP BY ALL
