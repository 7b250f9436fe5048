-- The raw claims, with every restated month in place of its first delivery.
SELECT * FROM claims_raw ANTI JOIN claims_restated USING (claim_from_month)
UNION ALL
SELECT * FROM claims_restated
