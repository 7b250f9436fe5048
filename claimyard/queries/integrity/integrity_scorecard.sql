WITH culprits AS (
    SELECT billing_provider_npi FROM checked_claims WHERE billing_invalid
    UNION
    SELECT servicing_provider_npi FROM checked_claims WHERE servicing_invalid
)
SELECT
    count(*) AS total_rows,
    count(*) FILTER (invalid) AS invalid_rows,
    count(*) FILTER (billing_invalid) AS billing_invalid_rows,
    count(*) FILTER (servicing_invalid) AS servicing_invalid_rows,
    (SELECT count(*) FROM culprits) AS distinct_invalid_ids,
    avg(invalid::INTEGER) AS invalid_rate,
    avg(billing_invalid::INTEGER) AS billing_invalid_rate,
    avg(servicing_invalid::INTEGER) AS servicing_invalid_rate,
    count(total_claim_lines) FILTER (NOT regexp_full_match(servicing_provider_npi, '\d{10}'))
        AS legacy_claim_volume
FROM checked_claims
