-- Typed claims with their service category.
SELECT *,
    CASE WHEN regexp_matches(hcpcs_code, '^J') THEN 'RX'
        WHEN regexp_matches(hcpcs_code, '^([AGH]0|T)') THEN 'OP'
        ELSE 'OTHER'
    END AS service_category
FROM claims_typed
