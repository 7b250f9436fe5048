SELECT
    b AS billing_provider_npi, length(b)::INTEGER AS len_billing, hex(b) AS billing_hex,
    s AS servicing_provider_npi, length(s)::INTEGER AS len_servicing, hex(s) AS servicing_hex,
    hcpcs_code, total_paid
FROM claims_typed AS claims(b, s)
WHERE total_paid > 1000000000
