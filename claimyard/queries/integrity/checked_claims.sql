-- Purged claims with the verdict on both identifiers.
SELECT c.*,
    billing_provider_npi IS NOT NULL AND b.npi IS NULL AS billing_invalid,
    servicing_provider_npi IS NOT NULL AND s.npi IS NULL AS servicing_unknown,
    servicing_unknown AND regexp_full_match(servicing_provider_npi, '\d{10}') AS servicing_invalid,
    billing_invalid OR servicing_invalid AS invalid
FROM purged_claims c
LEFT JOIN provider_dimension b ON b.npi = billing_provider_npi
LEFT JOIN provider_dimension s ON s.npi = servicing_provider_npi
