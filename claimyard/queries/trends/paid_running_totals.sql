WITH monthly AS (
    SELECT billing_provider_npi, claim_month AS paid_in, sum(total_paid) AS paid
    FROM calendar_fact
    GROUP BY ALL
)
SELECT billing_provider_npi, month AS claim_month,
    coalesce(sum(paid) FILTER (paid_in = month), 0) AS total_paid,
    coalesce(sum(paid) FILTER (paid_in > month - INTERVAL 1 YEAR), 0) AS paid_rolling_12m,
    coalesce(sum(paid) FILTER (year(paid_in) = year(month)), 0) AS paid_ytd
FROM monthly
JOIN reported_months ON month >= paid_in
GROUP BY ALL
