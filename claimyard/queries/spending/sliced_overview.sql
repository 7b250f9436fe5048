SELECT npi, provider_state, provider_type, provider_name,
    sum(total_paid) AS total_paid,
    sum(total_claim_lines)::BIGINT AS total_claims,
    sum(total_patients)::BIGINT AS total_patients
FROM role_view
WHERE claim_month BETWEEN DATE '2021-01-01' AND DATE '2023-12-01'
    AND provider_state IN ('CA', 'FL', 'NY', 'TX')
    AND service_category IN ('OP', 'RX')
GROUP BY ALL
