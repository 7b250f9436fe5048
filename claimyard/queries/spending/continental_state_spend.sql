SELECT provider_role, provider_state_us AS state, sum(total_paid) AS total_paid
FROM role_claims
JOIN located_providers USING (npi)
JOIN state_distribution USING (provider_state_us)
WHERE is_continental_us = 1
GROUP BY ALL
