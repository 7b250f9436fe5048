WITH decisions AS (
    SELECT *
    FROM quarantine_reviews
    QUALIFY 1 = row_number() OVER (
        PARTITION BY column_name, bad_value ORDER BY reviewed_at DESC, review_id DESC
    )
), fields AS (
    SELECT entry, source_file_name, unnest(range(7)) AS place,
        unnest(['billing_provider_npi_num', 'servicing_provider_npi_num', 'hcpcs_code',
            'claim_from_month', 'total_patients', 'total_claim_lines', 'total_paid'])
            AS column_name,
        unnest([billing_provider_npi_num, servicing_provider_npi_num, hcpcs_code,
            claim_from_month, total_patients, total_claim_lines, total_paid]) AS bad_value
    FROM (SELECT row_number() OVER () AS entry, * FROM judged_claims WHERE NOT accepted)
), entries AS (
    SELECT source_file_name,
        list(bad_value ORDER BY place) AS delivered,
        list(if(decision = 'Correctable', corrected_value, bad_value) ORDER BY place) AS corrected,
        bool_or(decision = 'Source Error') AS blamed
    FROM fields LEFT JOIN decisions USING (column_name, bad_value)
    GROUP BY entry, source_file_name
), decided AS (
    SELECT *,
        len(list_filter(corrected[1:2], lambda text:
            regexp_full_match(text, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
            AND abs(try_cast(text AS DOUBLE)) < 1e38
        )) = 2
            AND trim(corrected[3], ' ') <> ''
            AND regexp_full_match(corrected[4], '\d{4}-(0[1-9]|1[0-2])')
            AND corrected[4] >= '0001' AS passes,
        if(passes, corrected, delivered) AS shown
    FROM entries
)
SELECT shown[1] AS billing_provider_npi_num, shown[2] AS servicing_provider_npi_num,
    shown[3] AS hcpcs_code, shown[4] AS claim_from_month, shown[5] AS total_patients,
    shown[6] AS total_claim_lines, shown[7] AS total_paid, source_file_name,
    CASE WHEN passes THEN 'RELOADED' WHEN blamed THEN 'ESCALATED' ELSE 'RETAINED' END AS outcome
FROM decided
