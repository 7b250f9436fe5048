SELECT
    CASE
        WHEN NOT regexp_full_match(npi, '\d{10}') THEN 'Malformed'
        WHEN npi = '0000000000' THEN 'All Zeros'
        WHEN npi IN ('1234567890', '0123456789') THEN 'Sequential Placeholder'
        ELSE 'Other Invalid'
    END AS category,
    count(*) AS distinct_ids
FROM unknown_identifiers
GROUP BY category
