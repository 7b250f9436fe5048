SELECT npi, 'INVALID_NPI' AS data_quality_flag
FROM unknown_identifiers
