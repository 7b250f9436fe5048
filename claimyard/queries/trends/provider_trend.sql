SELECT provider_role, npi, claim_month,
    sum(total_paid) AS total_paid,
    sum(total_claim_lines)::BIGINT AS total_claims,
    sum(total_patients)::BIGINT AS total_patients
FROM role_claims
WHERE npi IS NOT NULL AND claim_month < (SELECT max(claim_month) FROM purged_claims)
GROUP BY ALL
