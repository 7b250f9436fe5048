SELECT breakdown, group_value,
    count(*) AS total_rows,
    count(*) FILTER (invalid) AS invalid_rows,
    count(*) FILTER (billing_invalid) AS billing_invalid_rows,
    count(*) FILTER (servicing_invalid) AS servicing_invalid_rows,
    invalid_rows / total_rows AS invalid_rate
FROM (
    SELECT invalid, billing_invalid, servicing_invalid,
        unnest(['provider', 'service_category', 'state']) AS breakdown,
        unnest([billing_provider_npi, service_category, provider_state_us]) AS group_value
    FROM checked_claims
    LEFT JOIN located_providers ON npi = billing_provider_npi
)
GROUP BY breakdown, group_value
