-- Every month from the first to the last one of the fact within the calendar.
SELECT unnest(generate_series(min(claim_month), max(claim_month), INTERVAL 1 MONTH))::DATE AS month
FROM calendar_fact
