-- The claims that the reports count: all but the incident's implausible amounts.
SELECT *
FROM categorized_claims
WHERE year(claim_month) <> 2018 OR total_paid IS NULL OR total_paid <= 100000000
