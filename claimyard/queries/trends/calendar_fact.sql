-- The fact within the years of the calendar.
SELECT *
FROM spending_fact
WHERE year(claim_month) BETWEEN 2018 AND 2027
