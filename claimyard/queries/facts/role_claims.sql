-- Every purged claim twice: once under its biller and once under its servicer.
SELECT 'Billing' AS provider_role, billing_provider_npi AS npi, * FROM family_claims
UNION ALL
SELECT 'Servicing', servicing_provider_npi, * FROM family_claims
