WITH restated AS (
    SELECT (claim_from_month || '-01')::DATE AS claim_month,
        CASE WHEN regexp_full_match(total_paid,
                '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
            THEN try_cast(regexp_replace(total_paid, '[\s\v]', '', 'g') AS DECIMAL(38, 0))
        END AS paid,
        NOT coalesce(year(claim_month) = 2018 AND paid > 100000000, false) AS stays
    FROM claims_restated
    WHERE regexp_full_match(claim_from_month, '\d{4}-(0[1-9]|1[0-2])')
        AND claim_from_month >= '0001'
), later AS (
    SELECT claim_month, count(*) FILTER (stays) AS n, sum(paid) FILTER (stays) AS paid
    FROM restated
    GROUP BY ALL
), earlier AS (
    SELECT claim_month, count(*) AS n, sum(total_paid) AS paid FROM purged_claims GROUP BY ALL
)
SELECT claim_month, later.n IS NOT NULL AS replaced,
    coalesce(earlier.n, 0) AS rows_before, coalesce(later.n, earlier.n) AS rows_after,
    earlier.paid AS paid_before, if(replaced, later.paid, earlier.paid) AS paid_after
FROM earlier FULL JOIN later USING (claim_month)
WHERE rows_before + rows_after > 0
