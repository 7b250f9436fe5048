-- The exact figures that the distinct-count sketches estimate.
SELECT period, coalesce(service_category, 'ALL') AS service_category,
    count(*) AS fact_rows,
    count(DISTINCT billing_provider_npi) AS billing_providers,
    count(DISTINCT servicing_provider_npi) AS servicing_providers,
    count(DISTINCT hcpcs_code) AS codes
FROM (
    SELECT *, unnest([strftime(claim_month, '%Y-%m'), strftime(claim_month, '%Y'), 'ALL']) AS period
    FROM purged_claims
)
GROUP BY period, ROLLUP (service_category)
