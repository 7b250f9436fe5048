SELECT billing_provider_npi, count(*) AS n_rows, max(total_paid) AS max_paid,
    min(total_paid) AS min_paid, avg(total_paid) AS avg_paid
FROM claims_typed
WHERE year(claim_month) = 2018
GROUP BY ALL
HAVING max_paid > 100000000
