SELECT *,
    percent_rank() OVER (own_role ORDER BY total_paid_amount DESC) AS paid_amount_percentile,
    percent_rank() OVER (own_role ORDER BY total_paid_amount) AS paid_percentile_ascending
FROM role_paid_summary
WINDOW own_role AS (PARTITION BY provider_role)
