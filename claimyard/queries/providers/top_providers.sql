WITH lists AS (
    SELECT provider_role, unnest(['All', provider_type]) AS scope, npi, provider_display_name,
        total_paid
    FROM provider_profile
)
SELECT *,
    rank() OVER (PARTITION BY provider_role, scope ORDER BY total_paid DESC)::INTEGER AS paid_rank
FROM lists
WHERE scope IS NOT NULL AND total_paid IS NOT NULL
QUALIFY paid_rank <= 10
