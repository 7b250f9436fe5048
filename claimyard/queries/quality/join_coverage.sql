WITH counts AS (
    SELECT 'billing_match' AS check_name, count(*) AS total_rows, count(npi) AS matched_rows
    FROM claims_typed LEFT JOIN provider_dimension ON npi = billing_provider_npi
    UNION ALL
    SELECT 'billing_name', count(*), count(billing_provider_name) FROM spending_fact
    UNION ALL
    SELECT 'hcpcs_description', count(*), count(hcpcs_description) FROM spending_fact
)
SELECT *,
    total_rows - matched_rows AS unmatched_rows,
    (round(10000 * matched_rows / nullif(total_rows, 0)) / 100)::DECIMAL(5, 2) AS matched_pct,
    (round(10000 * unmatched_rows / nullif(total_rows, 0)) / 100)::DECIMAL(5, 2) AS unmatched_pct
FROM counts
