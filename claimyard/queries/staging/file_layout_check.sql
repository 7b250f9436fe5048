WITH lines AS (
    SELECT *,
        list_transform(fields, lambda text:
            NOT regexp_full_match(text, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
            OR abs(try_cast(text AS DOUBLE)) >= 1e38
        ) AS no_number,
        NOT regexp_full_match(fields[4], '\d{4}-(0[1-9]|1[0-2])') OR fields[4] < '0001' AS no_month
    FROM split_csv_lines
    WHERE dataset = 'claims'
)
SELECT
    file_name,
    coalesce(bool_or(line_no = 1 AND list_transform(fields, lambda text: lower(text)) = [
        'billing_provider_npi_num', 'servicing_provider_npi_num', 'hcpcs_code', 'claim_from_month',
        'total_patients', 'total_claim_lines', 'total_paid'
    ]), false) AS header_ok,
    count(*) FILTER (line_no <> 1 AND fields IS NOT NULL) AS records,
    count(*) FILTER (line_no <> 1 AND fields IS NULL) AS malformed_lines,
    count(*) FILTER (line_no <> 1 AND (no_number[1] OR no_number[2])) AS bad_id_records,
    count(*) FILTER (line_no <> 1 AND no_month) AS bad_month_records,
    count(*) FILTER (line_no <> 1 AND (no_number[5] OR no_number[6] OR no_number[7]))
        AS bad_measure_records
FROM (SELECT DISTINCT file_name FROM claims_csv)
LEFT JOIN lines USING (file_name)
GROUP BY file_name
