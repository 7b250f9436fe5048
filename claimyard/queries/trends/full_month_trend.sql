SELECT * EXCLUDE (paid_per_claim),
    coalesce(total_paid = min(total_paid) OVER (), false) AS is_lowest,
    coalesce(total_paid = max(total_paid) OVER (), false) AS is_peak
FROM monthly_totals
WHERE claim_month < (SELECT max(claim_month) FROM monthly_totals)
