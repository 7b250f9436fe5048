WITH months AS (
    SELECT claim_month, count(*) AS total_rows, count(*) FILTER (invalid) AS invalid_npi_count,
        invalid_npi_count / total_rows AS invalid_npi_rate
    FROM checked_claims
    GROUP BY claim_month
)
SELECT m.*,
    m.invalid_npi_count - earlier.invalid_npi_count AS yoy_change,
    avg(m.invalid_npi_rate) OVER () AS mean_rate,
    stddev_samp(m.invalid_npi_rate) OVER () AS stddev_rate,
    (m.invalid_npi_rate - mean_rate) / nullif(stddev_rate, 0) AS z_score,
    coalesce(abs(z_score) >= 3, false) AS anomaly_flag
FROM months m
LEFT JOIN months earlier ON earlier.claim_month + INTERVAL 1 YEAR = m.claim_month
