SELECT provider_role, npi, code_family, sum(c.total_paid) AS total_paid,
    sum(c.total_paid) / nullif(sum(sum(c.total_paid)) OVER (PARTITION BY provider_role, npi), 0)
        AS paid_share
FROM role_claims c
WHERE npi IS NOT NULL
GROUP BY provider_role, npi, code_family
