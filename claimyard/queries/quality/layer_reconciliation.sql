WITH claim_keys(table_name, id, other_id, code) AS (
    SELECT 'claims_raw', billing_provider_npi_num, servicing_provider_npi_num, hcpcs_code
    FROM claims_raw
    UNION ALL
    SELECT 'claims_typed', billing_provider_npi, servicing_provider_npi, hcpcs_code
    FROM claims_typed
    UNION ALL
    SELECT 'claims_stage', billing_provider_npi, servicing_provider_npi, hcpcs_code
    FROM claims_stage
    UNION ALL
    SELECT 'spending_fact', billing_provider_npi, servicing_provider_npi, hcpcs_code
    FROM spending_fact
), provider_keys(table_name, id, other_id) AS (
    SELECT 'npi_raw', npi, npi FROM npi_raw
    UNION ALL
    SELECT 'provider_clean', npi, npi FROM provider_clean
    UNION ALL
    SELECT 'provider_dimension', npi, npi FROM provider_dimension
), code_keys(table_name, code) AS (
    SELECT 'hcpcs_raw', hcpc FROM hcpcs_raw
    UNION ALL
    SELECT 'hcpcs_clean', hcpcs_code FROM hcpcs_clean
    UNION ALL
    SELECT 'hcpcs_dimension', hcpcs_code FROM hcpcs_dimension
), all_keys AS (
    FROM claim_keys UNION ALL BY NAME FROM provider_keys UNION ALL BY NAME FROM code_keys
), layers(table_name, has_id, has_code) AS (
    SELECT unnest(['claims_raw', 'claims_typed', 'claims_stage', 'spending_fact']), true, true
    UNION ALL
    SELECT unnest(['npi_raw', 'provider_clean', 'provider_dimension']), true, false
    UNION ALL
    SELECT unnest(['hcpcs_raw', 'hcpcs_clean', 'hcpcs_dimension']), false, true
)
SELECT layers.table_name,
    count(k.table_name) AS row_count,
    CASE WHEN has_id THEN count(k.table_name) FILTER (id IS NULL OR other_id IS NULL) END
        AS null_id_rows,
    CASE WHEN has_id THEN count(DISTINCT id) END AS distinct_ids,
    CASE WHEN has_code THEN count(k.table_name) FILTER (code IS NULL) END AS null_code_rows,
    CASE WHEN has_code THEN count(DISTINCT code) END AS distinct_codes
FROM layers
LEFT JOIN all_keys k ON k.table_name = layers.table_name
GROUP BY layers.table_name, has_id, has_code
