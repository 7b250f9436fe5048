SELECT key_type, key_value, count(*) AS claim_rows
FROM (
    SELECT 'code' AS key_type, hcpcs_code AS key_value
    FROM claims_typed ANTI JOIN hcpcs_dimension USING (hcpcs_code)
    UNION ALL
    SELECT 'billing', billing_provider_npi
    FROM claims_typed ANTI JOIN provider_dimension ON npi = billing_provider_npi
)
WHERE key_value IS NOT NULL
GROUP BY ALL
