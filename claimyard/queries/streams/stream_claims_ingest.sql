SELECT source_file_name,
    count(*) FILTER (accepted) AS staged_rows,
    count(*) FILTER (NOT accepted) AS quarantined_rows,
    count(*) FILTER (
        accepted AND (paid > 100000000 OR regexp_matches(paid::VARCHAR, '3{6}|4{6}|5{6}|6{6}'))
    ) AS alert_rows,
    sum(paid) FILTER (accepted) AS staged_paid
FROM judged_claims
GROUP BY source_file_name
