SELECT if(npi IS NULL, 'UNMATCHED', 'MATCHED') AS match_status,
    count(*) AS row_count,
    (round(10000 * count(*) / sum(count(*)) OVER ()) / 100)::DECIMAL(5, 2) AS pct_of_total
FROM claims_typed
LEFT JOIN provider_dimension ON npi = billing_provider_npi
GROUP BY 1
