WITH marked AS (
    SELECT *,
        NOT coalesce(year(claim_month) = 2018 AND total_paid > 1000000000, false) AS in_stage,
        NOT coalesce(year(claim_month) = 2018 AND total_paid > 100000000, false) AS in_fact
    FROM categorized_claims
), stored(table_name, claim_month, paid, stays, repaired) AS (
    SELECT 'stage', claim_month, total_paid, in_stage, if(in_stage, total_paid, NULL) FROM marked
    UNION ALL
    SELECT 'fact', claim_month, total_paid, in_fact, if(in_fact, total_paid, NULL) FROM marked
    UNION ALL
    SELECT 'provider_monthly', claim_month, sum(total_paid), bool_or(in_fact),
        sum(total_paid) FILTER (in_fact)
    FROM marked
    GROUP BY claim_month, billing_provider_npi, servicing_provider_npi, service_category
    UNION ALL
    SELECT 'hcpcs_monthly', claim_month, sum(total_paid), bool_or(in_fact),
        sum(total_paid) FILTER (in_fact)
    FROM marked
    WHERE hcpcs_code IS NOT NULL
    GROUP BY claim_month, billing_provider_npi, servicing_provider_npi, hcpcs_code
)
SELECT table_name, claim_month, count(*) AS rows_before, count(*) FILTER (stays) AS rows_after,
    sum(paid) AS paid_before, sum(repaired) AS paid_after, max(repaired) AS max_paid_after
FROM stored
GROUP BY ALL
