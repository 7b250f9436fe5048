SELECT provider_role, npi, entity_type_code, sum(total_paid) AS total_paid_amount
FROM role_claims
JOIN provider_dimension USING (npi)
WHERE total_paid > 0 AND entity_type_code IN ('1', '2')
GROUP BY ALL
