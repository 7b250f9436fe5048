-- Both identifiers of every raw claim of the incident year, trimmed only.
SELECT trim(billing_provider_npi_num, ' ') AS billing_provider_npi,
    trim(servicing_provider_npi_num, ' ') AS servicing_provider_npi
FROM judged_claims
WHERE year(claim_month) = 2018
