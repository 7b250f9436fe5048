SELECT row_number() OVER (ORDER BY total_paid_amount DESC, npi, provider_role)::INTEGER AS position,
    provider_role, npi, provider_display_name, p.entity_type_code, total_paid_amount,
    paid_amount_percentile
FROM provider_role_percentiles p
JOIN provider_dimension USING (npi)
QUALIFY position <= 200
