SELECT provider_role, c.npi,
    p.npi IS NULL AS invalid_npi,
    primary_taxonomy_code IS NULL AS missing_taxonomy,
    provider_state_us IS NULL AS missing_state,
    bool_or(code_family = 'Invalid Codes') AS missing_code_family
FROM role_claims c
LEFT JOIN located_providers p ON p.npi = c.npi
WHERE c.npi IS NOT NULL
GROUP BY ALL
