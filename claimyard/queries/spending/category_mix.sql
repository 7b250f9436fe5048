WITH parts AS (
    SELECT year(claim_month)::INTEGER AS year, service_category, count(*) AS fact_rows,
        sum(total_paid) AS total_paid,
        sum(total_claim_lines)::BIGINT AS total_claims,
        sum(total_patients)::BIGINT AS total_patients,
        sum(total_paid) / nullif(sum(total_claim_lines), 0) AS paid_per_claim
    FROM purged_claims
    GROUP BY ALL
)
SELECT *, total_paid / nullif(sum(total_paid) OVER (PARTITION BY year), 0) AS paid_share
FROM parts
