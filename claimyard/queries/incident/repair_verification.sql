WITH checked AS (
    SELECT 'claims_typed' AS table_name, * FROM claims_typed
    UNION ALL BY NAME SELECT 'spending_fact' AS table_name, * FROM spending_fact
    UNION ALL BY NAME SELECT 'provider_monthly' AS table_name, * FROM provider_monthly
    UNION ALL BY NAME SELECT 'hcpcs_monthly' AS table_name, * FROM hcpcs_monthly
), caps(table_name, cap) AS (
    VALUES ('claims_typed', 1000000000), ('spending_fact', 100000000),
        ('provider_monthly', 100000000), ('hcpcs_monthly', 100000000)
)
SELECT table_name, cap::BIGINT AS cap,
    count(claim_month) AS checked_rows,
    count(*) FILTER (total_paid > cap) AS over_cap,
    count(*) FILTER (regexp_matches(total_paid::VARCHAR, '3{6}|4{6}|5{6}|6{6}')) AS repeating_digits,
    count(*) FILTER (total_paid > 1000000000000) AS trillions,
    if(table_name = 'provider_monthly', NULL, count(claim_month) - count(hcpcs_code)) AS null_codes,
    count(*) FILTER (billing_provider_npi NOT SIMILAR TO '\d{10}'
        OR servicing_provider_npi NOT SIMILAR TO '\d{10}') AS misshapen_ids,
    false AS stored
FROM caps
LEFT JOIN (SELECT * FROM checked WHERE year(claim_month) = 2018) USING (table_name)
GROUP BY table_name, cap
