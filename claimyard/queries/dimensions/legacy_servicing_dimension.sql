SELECT
    servicing_provider_npi AS legacy_id,
    CASE left(servicing_provider_npi, 1)
        WHEN 'A' THEN 'Agency / Atypical Provider'
        WHEN 'M' THEN 'Managed Care / County Provider'
        ELSE 'Other Legacy Identifier'
    END AS provider_category,
    count(total_claim_lines) AS claim_volume,
    min(service_category) AS sample_service_category
FROM purged_claims
WHERE NOT regexp_full_match(servicing_provider_npi, '\d{10}')
GROUP BY servicing_provider_npi
