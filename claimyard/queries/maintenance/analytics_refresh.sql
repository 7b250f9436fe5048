WITH paired AS (
    SELECT provider_role, npi,
        earlier.total_paid_amount AS paid_before, later.total_paid_amount AS paid_after,
        earlier.paid_percentile_ascending AS percentile_before,
        later.paid_percentile_ascending AS percentile_after,
        1 + (percentile_before >= 0.7)::INT + (percentile_before >= 0.9)::INT AS level_before,
        1 + (percentile_after >= 0.7)::INT + (percentile_after >= 0.9)::INT AS level_after
    FROM provider_role_percentiles earlier
    FULL JOIN refreshed_percentiles later USING (provider_role, npi)
)
SELECT * EXCLUDE (level_before, level_after),
    ['Low Risk', 'Medium Risk', 'High Risk'][level_before] AS tier_before,
    ['Low Risk', 'Medium Risk', 'High Risk'][level_after] AS tier_after,
    CASE WHEN level_before IS NULL THEN 'ENTERED'
        WHEN level_after IS NULL THEN 'LEFT'
        WHEN level_after > level_before THEN 'UP'
        WHEN level_after < level_before THEN 'DOWN'
        ELSE 'SAME'
    END AS movement
FROM paired
