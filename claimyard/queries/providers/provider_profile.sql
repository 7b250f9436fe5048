WITH activity AS (
    SELECT provider_role, npi,
        sum(total_paid) AS total_paid,
        sum(total_claim_lines)::BIGINT AS total_claims,
        sum(total_patients)::BIGINT AS total_patients,
        count(DISTINCT claim_month) AS active_months,
        sum(total_patients) / active_months AS patients_per_month,
        sum(total_paid) / nullif(sum(total_claim_lines), 0) AS paid_per_claim
    FROM role_claims
    GROUP BY provider_role, npi
)
SELECT provider_role, npi, provider_display_name, provider_type, primary_taxonomy_code,
    provider_state_us, data_quality_flag, activity.* EXCLUDE (provider_role, npi),
    paid_percentile, risk_tier
FROM activity
JOIN located_providers USING (npi)
JOIN provider_risk_tiers USING (provider_role, npi)
