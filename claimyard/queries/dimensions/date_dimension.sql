WITH days AS (
    SELECT DATE '2018-01-01' + n::INTEGER AS date_key FROM range(3652) numbers(n)
), linked AS (
    SELECT claim_from_month, count(*) AS claim_rows FROM claims_raw GROUP BY ALL
)
SELECT
    date_key,
    year(date_key)::INTEGER AS year,
    quarter(date_key)::INTEGER AS quarter,
    month(date_key)::INTEGER AS month,
    day(date_key)::INTEGER AS day,
    dayofweek(date_key)::INTEGER + 1 AS day_of_week,
    week(date_key)::INTEGER AS week_of_year,
    strftime(date_key, '%Y%m') AS year_month,
    strftime(date_key, '%Y-%m') AS year_month_text,
    strftime(date_key, '%Y-%m-%d') AS date_text,
    strftime(date_key, '%b %Y') AS month_name_year,
    monthname(date_key) AS month_name,
    dayname(date_key) AS day_name,
    year(date_key) || '-Q' || quarter(date_key) AS year_quarter,
    coalesce(claim_rows, 0) AS claim_rows
FROM days
LEFT JOIN linked ON claim_from_month || '-01' = date_key::VARCHAR
