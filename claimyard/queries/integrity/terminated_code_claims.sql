SELECT c.* EXCLUDE (service_category), description, status, termination_date,
    date_diff('month', date_trunc('month', termination_date), claim_month)::INT AS months_after
FROM purged_claims c
JOIN hcpcs_dimension USING (hcpcs_code)
WHERE termination_date < claim_month
