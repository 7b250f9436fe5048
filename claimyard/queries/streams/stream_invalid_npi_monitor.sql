WITH checked AS (
    SELECT make_timestamp(epoch_us(received_at))::DATE AS received_date,
        billing_provider_npi IS NOT NULL AND b.npi IS NULL AS billing_invalid,
        regexp_full_match(servicing_provider_npi, '\d{10}') AND s.npi IS NULL AS servicing_invalid
    FROM typed_deliveries
    LEFT JOIN provider_dimension b ON b.npi = billing_provider_npi
    LEFT JOIN provider_dimension s ON s.npi = servicing_provider_npi
)
SELECT received_date,
    count(*) AS total_rows,
    count(*) FILTER (billing_invalid) AS billing_invalid_rows,
    count(*) FILTER (servicing_invalid) AS servicing_invalid_rows,
    count(*) FILTER (billing_invalid OR servicing_invalid) AS invalid_rows,
    invalid_rows / total_rows AS invalid_rate
FROM checked
GROUP BY received_date
