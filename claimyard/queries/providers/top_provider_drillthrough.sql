SELECT provider_role, npi, t.scope AS provider_type, t.paid_rank, t.provider_display_name,
    p.provider_state_us, p.primary_taxonomy_code, t.total_paid, p.total_claims, p.total_patients,
    p.patients_per_month, p.paid_per_claim, p.paid_percentile, p.risk_tier,
    c.hcpcs_code AS top_code, c.description AS top_code_description, c.total_paid AS top_code_paid,
    f.missing_taxonomy, f.missing_state, f.missing_code_family
FROM top_providers t
JOIN provider_profile p USING (provider_role, npi)
JOIN provider_quality_flags f USING (provider_role, npi)
LEFT JOIN (SELECT * FROM top_codes_per_provider WHERE position = 1) c USING (provider_role, npi)
WHERE t.scope <> 'All'
