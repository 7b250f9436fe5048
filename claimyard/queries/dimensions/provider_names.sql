SELECT npi, first_name, middle_name, last_name, org_name, full_name, provider_display_name,
    data_quality_flag
FROM named_registry
