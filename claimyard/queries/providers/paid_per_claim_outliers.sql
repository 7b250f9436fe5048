WITH prices AS (
    SELECT hcpcs_code, billing_provider_npi,
        sum(total_paid) / sum(total_claim_lines) AS paid_per_claim
    FROM purged_claims
    WHERE billing_provider_npi IS NOT NULL AND hcpcs_code <> '' AND total_paid IS NOT NULL
        AND total_claim_lines > 0
    GROUP BY ALL
)
SELECT *,
    count(*) OVER code AS peers,
    avg(paid_per_claim) OVER code AS peer_mean,
    CASE WHEN count(DISTINCT paid_per_claim) OVER code > 1
        THEN (paid_per_claim - peer_mean) / stddev_samp(paid_per_claim) OVER code
    END AS z_score,
    coalesce(z_score >= 3, false) AS is_outlier
FROM prices
WINDOW code AS (PARTITION BY hcpcs_code)
