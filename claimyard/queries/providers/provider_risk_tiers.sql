SELECT provider_role, npi, paid_percentile_ascending AS paid_percentile,
    CASE WHEN paid_percentile >= 0.9 THEN 'High Risk'
        WHEN paid_percentile >= 0.7 THEN 'Medium Risk'
        WHEN paid_percentile < 0.7 THEN 'Low Risk'
    END AS risk_tier
FROM (SELECT unnest(['Billing', 'Servicing']) AS provider_role, npi FROM provider_dimension)
LEFT JOIN provider_role_percentiles USING (provider_role, npi)
WHERE npi IS NOT NULL
