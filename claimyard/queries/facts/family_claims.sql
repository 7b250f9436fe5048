-- Purged claims with the family of their code.
SELECT c.*, f.code_family
FROM purged_claims c
JOIN code_families f ON f.hcpcs_code IS NOT DISTINCT FROM c.hcpcs_code
