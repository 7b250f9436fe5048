SELECT dataset, key_value, count(*) AS row_count
FROM (
    SELECT 'provider' AS dataset, npi AS key_value FROM provider_clean
    UNION ALL
    SELECT 'hcpcs', hcpcs_code FROM hcpcs_clean
)
GROUP BY ALL
HAVING row_count > 1
