WITH events AS (
    SELECT lpad(trim(npi, ' '), 10, '0') AS npi,
        list_transform(
            [trim(npi_deactivation_date, ' '), trim(npi_reactivation_date, ' ')],
            lambda text: try_strptime(
                CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}|\d{8}')
                    AND NOT regexp_matches(text, '^0000|/0000$') THEN text END,
                ['%Y-%m-%d', '%m/%d/%Y', '%Y%m%d']
            )::DATE
        ) AS dates
    FROM npi_raw
), deactivated AS (
    SELECT * EXCLUDE (service_category, code_family),
        (SELECT max(dates[1]) FROM events e WHERE e.npi = c.npi AND dates[1] < claim_month)
            AS deactivation_date
    FROM role_claims c
), lapsed AS (
    SELECT *,
        (SELECT min(dates[2]) FROM events e WHERE e.npi = c.npi AND dates[2] >= deactivation_date)
            AS reactivation_date
    FROM deactivated c
    WHERE deactivation_date IS NOT NULL
)
SELECT * FROM lapsed WHERE reactivation_date IS NULL OR reactivation_date > last_day(claim_month)
