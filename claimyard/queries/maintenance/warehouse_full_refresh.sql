SELECT 'claims_typed' AS table_name, count(*) AS row_count, sum(total_paid) AS total_paid
FROM claims_typed
UNION ALL SELECT 'spending_fact', count(*), sum(total_paid) FROM spending_fact
UNION ALL SELECT 'provider_role_percentiles', count(*), sum(total_paid_amount)
    FROM provider_role_percentiles
UNION ALL SELECT 'claims_raw', count(*), NULL FROM claims_raw
UNION ALL SELECT 'npi_raw', count(*), NULL FROM npi_raw
UNION ALL SELECT 'hcpcs_raw', count(*), NULL FROM hcpcs_raw
UNION ALL SELECT 'quarantine', count(*), NULL FROM judged_claims WHERE claim_month IS NULL
UNION ALL SELECT 'service_category_dimension', count(*), NULL FROM service_category_dimension
UNION ALL SELECT 'hcpcs_dimension', count(*), NULL FROM hcpcs_dimension
UNION ALL SELECT 'provider_clean', count(*), NULL FROM provider_clean
UNION ALL SELECT 'provider_dimension', count(*), NULL FROM provider_dimension
UNION ALL SELECT 'provider_master', count(*), NULL FROM provider_master
UNION ALL SELECT 'date_dimension', count(*), NULL FROM date_dimension
UNION ALL SELECT 'legacy_servicing_dimension', count(*), NULL FROM legacy_servicing_dimension
UNION ALL SELECT 'invalid_npi_trend', count(*), NULL FROM invalid_npi_trend
UNION ALL SELECT 'invalid_npi_anomalies', count(*), NULL FROM invalid_npi_anomalies
