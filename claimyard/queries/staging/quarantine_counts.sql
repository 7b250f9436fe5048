SELECT
    source_file_name,
    'STRUCTURAL_ERROR' AS error_category,
    count(*) FILTER (NOT accepted) AS rejected_rows,
    count(*) AS file_rows,
    rejected_rows / file_rows AS rejected_share
FROM judged_claims
GROUP BY source_file_name
HAVING rejected_rows > 0
