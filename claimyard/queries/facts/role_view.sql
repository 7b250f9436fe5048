SELECT servicing_provider_npi AS npi, hcpcs_code, claim_month, total_patients, total_claim_lines,
    total_paid, service_category,
    servicing_provider_state AS provider_state,
    servicing_provider_type AS provider_type,
    servicing_provider_name AS provider_name,
    hcpcs_description, hcpcs_short_description, hcpcs_status
FROM spending_fact
