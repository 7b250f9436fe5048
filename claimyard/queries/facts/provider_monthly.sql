SELECT claim_month, billing_provider_npi, billing_provider_state, servicing_provider_npi,
    servicing_provider_state, service_category,
    sum(total_claim_lines)::BIGINT AS total_claim_lines,
    sum(total_paid) AS total_paid,
    sum(total_patients)::BIGINT AS total_patients
FROM spending_fact
GROUP BY ALL
