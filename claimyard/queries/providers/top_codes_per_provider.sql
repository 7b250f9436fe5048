WITH sums AS (
    SELECT provider_role, npi, hcpcs_code, sum(total_paid) AS total_paid
    FROM role_claims c
    WHERE npi IS NOT NULL AND hcpcs_code <> '' AND c.total_paid IS NOT NULL
    GROUP BY ALL
)
SELECT provider_role, npi,
    row_number() OVER (
        PARTITION BY provider_role, npi ORDER BY total_paid DESC, hcpcs_code
    )::INTEGER AS position,
    hcpcs_code, description, total_paid
FROM sums
LEFT JOIN hcpcs_dimension USING (hcpcs_code)
QUALIFY position <= 5
