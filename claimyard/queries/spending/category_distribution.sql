SELECT service_category, count(*) AS fact_rows
FROM purged_claims
GROUP BY ALL
