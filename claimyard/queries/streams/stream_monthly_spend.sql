SELECT claim_month,
    CASE WHEN regexp_matches(hcpcs_code, '^J') THEN 'RX'
        WHEN regexp_matches(hcpcs_code, '^([AGH]0|T)') THEN 'OP'
        ELSE 'OTHER'
    END AS service_category,
    count(*) AS fact_rows,
    count(*) FILTER (datediff('month', claim_month, make_timestamp(epoch_us(received_at))) >= 2)
        AS late_rows,
    sum(total_paid) AS total_paid,
    sum(total_claim_lines)::BIGINT AS total_claims,
    sum(total_patients)::BIGINT AS total_patients
FROM typed_deliveries d
WHERE year(claim_month) <> 2018 OR d.total_paid IS NULL OR d.total_paid <= 100000000
GROUP BY ALL
