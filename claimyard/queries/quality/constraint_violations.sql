SELECT 'pk_provider' AS constraint_name, count(*) AS checked_rows,
    count(*) FILTER (npi IS NULL OR sharers > 1) AS violating_rows
FROM (SELECT npi, count(*) OVER (PARTITION BY npi) AS sharers FROM provider_dimension)
UNION ALL
SELECT 'pk_hcpcs', count(*), count(*) FILTER (hcpcs_code IS NULL OR sharers > 1)
FROM (SELECT hcpcs_code, count(*) OVER (PARTITION BY hcpcs_code) AS sharers FROM hcpcs_dimension)
UNION ALL
SELECT 'fk_billing', count(*), count(*) FILTER (billing_invalid) FROM checked_claims
UNION ALL
SELECT 'fk_servicing', count(*), count(*) FILTER (servicing_unknown) FROM checked_claims
UNION ALL
SELECT 'fk_hcpcs', count(*), count(c.hcpcs_code) - count(d.hcpcs_code)
FROM purged_claims c LEFT JOIN hcpcs_dimension d ON d.hcpcs_code = c.hcpcs_code
UNION ALL
SELECT 'fact_grain', count(*), count(*) FILTER (sharers > 1)
FROM (
    SELECT count(*) OVER (
        PARTITION BY billing_provider_npi, servicing_provider_npi, hcpcs_code, claim_month
    ) AS sharers
    FROM purged_claims
)
