WITH monthly AS (
    SELECT billing_provider_state, claim_month, sum(total_paid) AS paid
    FROM calendar_fact
    GROUP BY ALL
), compared AS (
    SELECT billing_provider_state, month,
        coalesce(sum(paid) FILTER (claim_month = month), 0) AS this,
        coalesce(sum(paid) FILTER (claim_month = month - INTERVAL 1 MONTH), 0) AS month_ago,
        coalesce(sum(paid) FILTER (claim_month = month - INTERVAL 1 YEAR), 0) AS year_ago
    FROM (SELECT *, unnest((SELECT list(month) FROM reported_months)) AS month FROM monthly)
    GROUP BY ALL
)
SELECT billing_provider_state, month AS claim_month, this AS total_paid,
    this - month_ago AS paid_mom, this - year_ago AS paid_yoy,
    this / nullif(year_ago, 0) AS paid_yoy_ratio
FROM compared
