-- The incident year summed per month, provider pair and code, before any purge.
SELECT claim_month, billing_provider_npi, servicing_provider_npi, service_category, hcpcs_code,
    sum(total_claim_lines)::BIGINT AS total_claim_lines,
    sum(total_paid) AS total_paid,
    sum(total_patients)::BIGINT AS total_patients
FROM categorized_claims
WHERE year(claim_month) = 2018 AND hcpcs_code IS NOT NULL
GROUP BY ALL
