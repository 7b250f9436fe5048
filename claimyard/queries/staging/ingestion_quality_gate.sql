SELECT
    billing_provider_npi_num, servicing_provider_npi_num, c.hcpcs_code, claim_from_month,
    total_patients, total_claim_lines, total_paid, source_file_name,
    concat_ws(',',
        CASE WHEN billing_provider_npi_num IS NULL OR servicing_provider_npi_num IS NULL
            THEN 'NULL_ID' END,
        CASE WHEN NOT regexp_full_match(billing_provider_npi_num, ' *\d{10} *')
            OR NOT regexp_full_match(servicing_provider_npi_num, ' *\d{10} *') THEN 'BAD_ID' END,
        CASE WHEN coalesce(trim(c.hcpcs_code, ' '), '') = '' THEN 'NULL_CODE'
            WHEN d.hcpcs_code IS NULL THEN 'UNKNOWN_CODE' END,
        CASE WHEN paid > 100000000 THEN 'PAID_OVER_CAP' END,
        CASE WHEN regexp_matches(paid::VARCHAR, '3{6}|4{6}|5{6}|6{6}') THEN 'REPEATED_DIGITS' END
    ) AS failed_rules
FROM judged_claims c
LEFT JOIN hcpcs_dimension d ON d.hcpcs_code = upper(trim(c.hcpcs_code, ' '))
WHERE failed_rules <> ''
