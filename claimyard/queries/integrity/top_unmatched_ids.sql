SELECT row_number() OVER (ORDER BY count(*) DESC, billing_provider_npi)::INTEGER AS position,
    billing_provider_npi, count(*) AS row_count
FROM claims_typed ANTI JOIN provider_dimension ON npi = billing_provider_npi
GROUP BY billing_provider_npi
QUALIFY position <= 10
