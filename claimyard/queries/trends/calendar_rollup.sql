WITH dated AS (
    SELECT *, year(claim_month)::INTEGER AS year, quarter(claim_month)::INTEGER AS quarter,
        month(claim_month)::INTEGER AS month
    FROM purged_claims
)
SELECT
    ['month', 'quarter', 'year', 'total'][1 + bit_count(grouping(year, quarter, month))] AS level,
    year, quarter, month,
    sum(total_paid) AS total_paid,
    sum(total_claim_lines)::BIGINT AS total_claims,
    sum(total_patients)::BIGINT AS total_patients
FROM dated
GROUP BY ROLLUP (year, quarter, month)
