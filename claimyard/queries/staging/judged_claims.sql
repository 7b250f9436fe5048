-- Every raw claim with its month, its numbers, and whether strict staging accepts it.
WITH numbered AS (
    SELECT *,
        list_transform(
            [billing_provider_npi_num, servicing_provider_npi_num,
             total_patients, total_claim_lines, total_paid],
            lambda text: CASE
                WHEN regexp_full_match(text, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
                THEN try_cast(regexp_replace(text, '[\s\v]', '', 'g') AS DECIMAL(38, 0))
            END
        ) AS numbers,
        CASE WHEN regexp_full_match(claim_from_month, '\d{4}-\d{2}') AND claim_from_month >= '0001'
            THEN try_cast(claim_from_month || '-01' AS DATE)
        END AS claim_month
    FROM claims_raw
)
SELECT * EXCLUDE (numbers),
    try_cast(numbers[3] AS BIGINT) AS patients,
    try_cast(numbers[4] AS BIGINT) AS claim_lines,
    numbers[5] AS paid,
    claim_month IS NOT NULL AND numbers[1] IS NOT NULL AND numbers[2] IS NOT NULL
        AND coalesce(trim(hcpcs_code, ' '), '') <> '' AS accepted
FROM numbered
