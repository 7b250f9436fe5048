SELECT c.hcpcs_code, d.description, count(*) AS row_count
FROM claims_raw c
LEFT JOIN hcpcs_dimension d ON d.hcpcs_code = c.hcpcs_code
GROUP BY ALL
