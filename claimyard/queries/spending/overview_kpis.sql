WITH slicers AS (
    SELECT c.*, p.npi AS registered, year(claim_month)::VARCHAR AS claim_year,
        coalesce(provider_state_us, 'UNKNOWN') AS home
    FROM role_claims c
    LEFT JOIN located_providers p ON p.npi = c.npi
)
SELECT provider_role,
    coalesce(claim_year, 'ALL') AS year,
    coalesce(home, 'ALL') AS state,
    coalesce(service_category, 'ALL') AS service_category,
    sum(total_paid) AS total_paid,
    sum(total_claim_lines)::BIGINT AS total_claims,
    sum(total_patients)::BIGINT AS total_patients,
    count(DISTINCT registered) AS active_providers,
    count(DISTINCT coalesce('=' || hcpcs_code, '')) AS distinct_codes,
    sum(total_paid) / distinct_codes AS paid_per_code
FROM slicers
GROUP BY provider_role, CUBE (claim_year, home, service_category)
