SELECT npi, entity_type_code, provider_type, provider_display_name, primary_taxonomy_code,
    provider_state_us, data_quality_flag
FROM located_providers
UNION ALL BY NAME
SELECT *
FROM unknown_providers
