SELECT c.*,
    b.provider_state_us AS billing_provider_state,
    b.provider_type AS billing_provider_type,
    b.provider_display_name AS billing_provider_name,
    s.provider_state_us AS servicing_provider_state,
    s.provider_type AS servicing_provider_type,
    s.provider_display_name AS servicing_provider_name,
    h.description AS hcpcs_description,
    h.short_description AS hcpcs_short_description,
    h.status AS hcpcs_status
FROM purged_claims c
LEFT JOIN located_providers b ON b.npi = c.billing_provider_npi
LEFT JOIN located_providers s ON s.npi = c.servicing_provider_npi
LEFT JOIN hcpcs_dimension h ON h.hcpcs_code = c.hcpcs_code
