WITH fractions AS (
    SELECT invalid_rate,
        abs(servicing_invalid_rate - billing_invalid_rate) AS role_gap,
        (SELECT avg(anomaly_flag::INTEGER) FROM invalid_rate_anomalies) AS anomalous_month_share,
        (
            SELECT avg(if(NOT regexp_full_match(billing_provider_npi, '\d{10}')
                OR NOT regexp_full_match(servicing_provider_npi, '\d{10}'), 1, 0))
            FROM purged_claims
        ) AS malformed_row_share
    FROM integrity_scorecard
)
SELECT *,
    100 - 25 * (invalid_rate + role_gap + anomalous_month_share + malformed_row_share)
        AS integrity_score
FROM fractions
