SELECT claim_month, service_category, billing_provider_state,
    sum(total_paid) AS total_paid,
    sum(total_claim_lines)::BIGINT AS total_claims,
    sum(total_patients)::BIGINT AS total_patients,
    sum(total_paid) / nullif(sum(total_claim_lines), 0) AS paid_per_claim
FROM spending_fact
GROUP BY ALL
