SELECT claim_month,
    sum(total_paid) AS total_paid,
    count(DISTINCT coalesce('=' || hcpcs_code, '')) AS distinct_codes,
    sum(total_paid) / distinct_codes AS paid_per_code
FROM purged_claims
GROUP BY claim_month
