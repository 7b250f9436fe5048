SELECT $CLAIM_FIELDS, file_name AS source_file_name
FROM split_csv_lines
WHERE dataset = 'claims' AND line_no <> 1 AND fields IS NOT NULL
