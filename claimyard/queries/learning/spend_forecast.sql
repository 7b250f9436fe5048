WITH training AS (
    SELECT month FROM reported_months WHERE month < (SELECT max(month) FROM reported_months)
), paid AS (
    SELECT hcpcs_code, month, sum(total_paid)::DOUBLE AS paid
    FROM calendar_fact JOIN training ON month = claim_month
    WHERE hcpcs_code <> ''
    GROUP BY ALL
), series AS (
    SELECT hcpcs_code, month, coalesce(paid.paid, 0) AS y, year(month) * 12 + month(month) AS t
    FROM (
        SELECT hcpcs_code, unnest((SELECT list(month) FROM training)) AS month
        FROM (SELECT DISTINCT hcpcs_code FROM paid)
    )
    LEFT JOIN paid USING (hcpcs_code, month)
), centred AS (
    SELECT *, avg(y) OVER season AS level, t - avg(t) OVER season AS x
    FROM series
    WINDOW season AS (PARTITION BY hcpcs_code, month(month))
), sloped AS (
    SELECT *, regr_slope(y - level, x) OVER (PARTITION BY hcpcs_code) AS slope FROM centred
)
SELECT hcpcs_code, (month + INTERVAL 1 YEAR)::DATE AS forecast_month,
    if(level + slope * (x + 12) < 0.01, 0, level + slope * (x + 12)) AS forecast_paid,
    sqrt(avg(pow(y - level - slope * x, 2)) OVER code) AS training_rmse
FROM sloped
WINDOW code AS (PARTITION BY hcpcs_code)
QUALIFY count(*) OVER code >= 24 AND t > max(t) OVER code - 12
