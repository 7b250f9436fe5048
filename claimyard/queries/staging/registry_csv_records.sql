SELECT $REGISTRY_FIELDS, file_name AS source_file_name
FROM split_csv_lines
WHERE dataset = 'provider' AND line_no <> 1 AND fields IS NOT NULL
