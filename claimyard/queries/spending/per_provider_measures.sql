SELECT provider_state_us,
    count(DISTINCT coalesce(npi, '')) AS distinct_providers,
    count(DISTINCT billing_provider_npi) AS active_providers,
    sum(total_paid) AS total_paid,
    sum(total_claim_lines)::BIGINT AS total_claims,
    sum(total_patients)::BIGINT AS total_patients,
    sum(total_paid) / distinct_providers AS paid_per_provider,
    sum(total_claim_lines) / distinct_providers AS claims_per_provider,
    sum(total_patients) / distinct_providers AS patients_per_provider
FROM located_providers
LEFT JOIN purged_claims ON billing_provider_npi = npi
GROUP BY provider_state_us
