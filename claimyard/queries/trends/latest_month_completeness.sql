SELECT max(claim_month) AS latest_month, count(*) AS row_count,
    if(count(*) < 2000000, 'Latest Month Incomplete', 'Latest Month Complete') AS status
FROM purged_claims
WHERE claim_month = (SELECT max(claim_month) FROM purged_claims)
