WITH paid AS (
    SELECT npi, primary_taxonomy_code, code_family, sum(total_paid) AS paid
    FROM family_claims JOIN provider_dimension ON npi = billing_provider_npi
    WHERE total_paid > 0 AND primary_taxonomy_code IS NOT NULL
    GROUP BY ALL
), billers AS (
    SELECT npi, primary_taxonomy_code, sum(paid) AS total_paid,
        count(*) OVER (PARTITION BY primary_taxonomy_code) AS peers
    FROM paid
    GROUP BY npi, primary_taxonomy_code
), pooled AS (
    SELECT primary_taxonomy_code, code_family,
        sum(paid) / sum(sum(paid)) OVER (PARTITION BY primary_taxonomy_code) AS share
    FROM paid
    GROUP BY primary_taxonomy_code, code_family
)
SELECT npi, primary_taxonomy_code, total_paid, peers,
    sum(abs(coalesce(paid.paid, 0) / total_paid - share)) / 2 AS mix_deviation
FROM billers
JOIN pooled USING (primary_taxonomy_code)
LEFT JOIN paid USING (npi, primary_taxonomy_code, code_family)
GROUP BY ALL
