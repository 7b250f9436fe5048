WITH marked AS (
    SELECT npi, claim_month,
        invalid_npi OR missing_taxonomy OR missing_state OR code_family = 'Invalid Codes' AS issue
    FROM role_claims JOIN provider_quality_flags USING (provider_role, npi)
    WHERE provider_role = 'Billing'
), billers AS (
    SELECT npi, count(*) AS total_rows, count(*) FILTER (issue) AS issue_rows,
        count(DISTINCT claim_month) FILTER (issue) AS issue_months
    FROM marked
    GROUP BY npi
)
SELECT row_number() OVER (ORDER BY issue_rows DESC, npi)::INTEGER AS position, *
FROM billers
WHERE issue_rows >= 2
QUALIFY position <= 25
