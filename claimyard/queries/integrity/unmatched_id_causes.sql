SELECT
    CASE
        WHEN id IS NULL THEN 'BLANK'
        WHEN id = '2147483647' THEN 'INT_OVERFLOW'
        WHEN NOT regexp_full_match(id, '[1-9]\d{9}') THEN 'NON_NPI'
        WHEN regexp_matches(id, '^1234567|0{7}|1{7}|2{7}|3{7}|4{7}|5{7}|6{7}|7{7}|8{7}|9{7}')
            THEN 'PLACEHOLDER'
        WHEN regexp_matches(id, '^[3-9]') THEN 'OUT_OF_RANGE'
        ELSE 'NOT_IN_REGISTRY'
    END AS cause,
    count(*) AS row_count,
    count(DISTINCT id) AS distinct_ids
FROM (SELECT billing_provider_npi AS id FROM claims_typed)
ANTI JOIN provider_dimension ON npi = id
GROUP BY cause
