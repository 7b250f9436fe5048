-- The identifiers on typed claims, of either role, that the registry lacks.
SELECT unnest([billing_provider_npi, servicing_provider_npi]) AS npi FROM claims_typed
EXCEPT
SELECT npi FROM provider_dimension
EXCEPT
SELECT NULL
