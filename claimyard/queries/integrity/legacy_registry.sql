WITH categories AS (
    SELECT servicing_provider_npi AS legacy_id, service_category
    FROM spending_fact
    GROUP BY legacy_id, service_category
    QUALIFY row_number() OVER (PARTITION BY legacy_id ORDER BY count(*) DESC, service_category) = 1
), states AS (
    SELECT servicing_provider_npi AS legacy_id, billing_provider_state AS state
    FROM spending_fact
    WHERE state IS NOT NULL
    GROUP BY legacy_id, state
    QUALIFY row_number() OVER (PARTITION BY legacy_id ORDER BY count(*) DESC, state) = 1
)
SELECT legacy_id, provider_category, claim_volume, service_category, state,
    rank() OVER (ORDER BY claim_volume DESC) AS volume_rank
FROM legacy_servicing_dimension
JOIN categories USING (legacy_id)
LEFT JOIN states USING (legacy_id)
