WITH deliveries AS (
    SELECT * EXCLUDE (accepted),
        if(billing_provider_npi || servicing_provider_npi || nullif(hcpcs_code, '') IS NULL,
            row_number() OVER (), 0) AS own_claim
    FROM typed_deliveries
    WHERE year(claim_month) <> 2018 OR total_paid IS NULL OR total_paid <= 100000000
)
SELECT * EXCLUDE (own_claim),
    count(*) OVER claim AS versions,
    coalesce(sum(total_paid) OVER claim, 0) - coalesce(total_paid, 0) AS superseded_paid
FROM deliveries
WINDOW claim AS (
    PARTITION BY billing_provider_npi, servicing_provider_npi, hcpcs_code, claim_month, own_claim
)
QUALIFY row_number() OVER (claim ORDER BY received_at DESC, total_paid DESC NULLS LAST,
    total_claim_lines DESC NULLS LAST, total_patients DESC NULLS LAST, source_file_name) = 1
