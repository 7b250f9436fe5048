WITH peers AS (
    SELECT provider_role, npi,
        sum(total_paid) AS total_paid,
        sum(total_claim_lines)::BIGINT AS total_claims,
        sum(total_patients)::BIGINT AS total_patients
    FROM role_claims c
    JOIN role_paid_summary USING (provider_role, npi)
    WHERE c.total_paid > 0
    GROUP BY ALL
)
SELECT *,
    quantile_cont(total_paid::DOUBLE, 0.5) OVER own_role AS paid_median,
    quantile_cont(total_paid::DOUBLE, 0.9) OVER own_role AS paid_p90,
    quantile_cont(total_claims, 0.5) OVER own_role AS claims_median,
    quantile_cont(total_claims, 0.9) OVER own_role AS claims_p90,
    quantile_cont(total_patients, 0.5) OVER own_role AS patients_median,
    quantile_cont(total_patients, 0.9) OVER own_role AS patients_p90
FROM peers
WINDOW own_role AS (PARTITION BY provider_role)
