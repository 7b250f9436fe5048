WITH staged AS (
    SELECT claim_month, total_paid, true AS at_once FROM claims_stage
    UNION ALL
    SELECT (claim_from_month || '-01')::DATE,
        CASE WHEN regexp_full_match(total_paid,
                '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
            THEN try_cast(regexp_replace(total_paid, '[\s\v]', '', 'g') AS DECIMAL(38, 0))
        END,
        false
    FROM quarantine_reprocess
    WHERE outcome = 'RELOADED'
)
SELECT claim_month,
    count(*) FILTER (at_once) AS rows_before, count(*) AS rows_after,
    sum(total_paid) FILTER (at_once) AS paid_before, sum(total_paid) AS paid_after
FROM staged
WHERE year(claim_month) <> 2018 OR total_paid IS NULL OR total_paid <= 100000000
GROUP BY claim_month
