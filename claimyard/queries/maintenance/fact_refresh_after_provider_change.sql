SELECT provider_role, npi,
    stale.provider_state_us AS old_state,
    stale.provider_type AS old_type,
    stale.provider_display_name AS old_name,
    fresh.provider_state_us AS new_state,
    fresh.provider_type AS new_type,
    fresh.provider_display_name AS new_name,
    count(*) AS fact_rows
FROM role_claims
JOIN updated_providers fresh USING (npi)
LEFT JOIN located_providers stale USING (npi)
WHERE (old_state, old_type, old_name) IS DISTINCT FROM (new_state, new_type, new_name)
GROUP BY ALL
