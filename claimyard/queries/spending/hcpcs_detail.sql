SELECT hcpcs_code, description, code_family,
    sum(total_paid) AS total_paid,
    sum(total_claim_lines)::BIGINT AS total_claims,
    sum(total_patients)::BIGINT AS total_patients,
    sum(total_paid) / nullif(sum(total_claim_lines), 0) AS paid_per_claim
FROM family_claims
LEFT JOIN hcpcs_dimension USING (hcpcs_code)
GROUP BY ALL
