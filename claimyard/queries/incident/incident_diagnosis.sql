SELECT *,
    coalesce(total_paid > 100000000, false) AS over_100m,
    coalesce(total_paid > 1000000000000, false) AS over_1t,
    coalesce(hcpcs_code = '', true) AS missing_code,
    coalesce(regexp_matches(total_paid::VARCHAR, '3{6}|4{6}|5{6}|6{6}'), false) AS repeating_digits,
    coalesce(total_paid > 1000000000 AND total_claim_lines BETWEEN 1 AND 20000
        AND total_patients BETWEEN 1 AND 20000, false) AS column_shift,
    total_paid IS NULL AS paid_not_numeric
FROM claims_typed
WHERE year(claim_month) = 2018
    AND (over_100m OR missing_code OR repeating_digits OR paid_not_numeric)
