WITH families AS (
    SELECT year(claim_month)::INTEGER AS year, code_family, sum(total_paid) AS total_paid
    FROM family_claims
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY year ORDER BY total_paid DESC)::INTEGER AS paid_rank
FROM families
WHERE total_paid IS NOT NULL
QUALIFY paid_rank <= 10
