SELECT *
FROM incident_pair_sums
WHERE total_paid > 1000000000000
