-- The quarantine entries of one load, without their load time.
SELECT
    source_file_name,
    'STRUCTURAL_ERROR' AS error_category,
    '{' || concat_ws(',',
        '"billing_provider_npi_num":' || to_json(billing_provider_npi_num),
        '"servicing_provider_npi_num":' || to_json(servicing_provider_npi_num),
        '"hcpcs_code":' || to_json(hcpcs_code),
        '"claim_from_month":' || to_json(claim_from_month),
        '"total_patients":' || to_json(total_patients),
        '"total_claim_lines":' || to_json(total_claim_lines),
        '"total_paid":' || to_json(total_paid)
    ) || '}' AS raw_row_content
FROM judged_claims
WHERE NOT accepted
