WITH months AS (
    SELECT claim_month, count(*) AS invalid_claims,
        count(*) - avg(count(*)) OVER () AS excess,
        3 * stddev_samp(count(*)) OVER () AS allowed
    FROM checked_claims
    WHERE servicing_unknown
    GROUP BY claim_month
)
SELECT claim_month, invalid_claims,
    if(abs(excess) > allowed, if(excess > 0, 'SPIKE', 'DROP'), 'NORMAL') AS anomaly_status
FROM months
