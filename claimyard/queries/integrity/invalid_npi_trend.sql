SELECT date_key AS claim_month,
    count(*) FILTER (billing_invalid) AS invalid_billing_count,
    count(*) FILTER (servicing_invalid) AS invalid_servicing_count,
    invalid_billing_count + invalid_servicing_count AS total_invalid_npi
FROM date_dimension
LEFT JOIN checked_claims c ON c.claim_month = date_key
WHERE date_key >= ANY (SELECT claim_month FROM purged_claims GROUP BY ALL)
    AND date_key <= ANY (SELECT claim_month FROM purged_claims GROUP BY ALL)
GROUP BY date_key
