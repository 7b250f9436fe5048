-- Typed claims that still carry their file, their arrival and the strict verdict.
SELECT
    lpad(trim(billing_provider_npi_num, ' '), 10, '0') AS billing_provider_npi,
    lpad(trim(servicing_provider_npi_num, ' '), 10, '0') AS servicing_provider_npi,
    upper(trim(hcpcs_code, ' ')) AS hcpcs_code,
    claim_month,
    patients AS total_patients,
    claim_lines AS total_claim_lines,
    paid AS total_paid,
    source_file_name, received_at, accepted
FROM judged_claims
WHERE claim_month IS NOT NULL
