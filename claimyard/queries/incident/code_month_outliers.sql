SELECT hcpcs_code, claim_month, sum(pairs.total_paid) AS total_paid,
    count(*) FILTER (pairs.total_paid > 1000000000000) AS trillion_pairs
FROM incident_pair_sums pairs
GROUP BY ALL
HAVING sum(pairs.total_paid) > 100000000
