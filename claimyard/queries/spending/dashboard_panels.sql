WITH selected AS (
    SELECT 'default' AS selection, * FROM role_claims WHERE provider_role = 'Billing'
    UNION ALL
    SELECT 'focus', * FROM role_claims
    WHERE provider_role = 'Servicing'
        AND claim_month BETWEEN DATE '2021-01-01' AND DATE '2023-12-01'
        AND service_category IN ('OP', 'RX')
        AND npi IN (
            SELECT npi FROM located_providers WHERE provider_state_us IN ('CA', 'FL', 'NY', 'TX'))
), placed AS (
    SELECT s.*, 'codes' AS panel, s.hcpcs_code AS item, description AS label
    FROM selected s LEFT JOIN hcpcs_dimension USING (hcpcs_code)
    UNION ALL SELECT *, 'categories', service_category, NULL FROM selected
    UNION ALL SELECT *, 'top_families', code_family, NULL FROM selected
    UNION ALL SELECT s.*, 'top_providers', npi, provider_display_name
    FROM selected s JOIN located_providers USING (npi)
    UNION ALL SELECT *, 'trend', code_family, NULL FROM selected
    WHERE claim_month < (SELECT max(claim_month) FROM purged_claims)
), summed AS (
    SELECT selection, panel, item, if(panel = 'trend', claim_month, NULL) AS claim_month, label,
        sum(total_paid) AS total_paid,
        sum(total_claim_lines)::BIGINT AS total_claims,
        sum(total_patients)::BIGINT AS total_patients
    FROM placed
    GROUP BY ALL
)
SELECT *,
    total_paid / nullif(total_claims, 0) AS paid_per_claim,
    if(panel = 'categories', total_paid / nullif(sum(total_paid) OVER own, 0), NULL) AS paid_share,
    if(panel LIKE 'top%', rank() OVER (own ORDER BY total_paid DESC NULLS LAST), NULL)::INT
        AS paid_rank
FROM summed
WINDOW own AS (PARTITION BY selection, panel)
QUALIFY paid_rank IS NULL OR (paid_rank <= 10 AND total_paid IS NOT NULL)
