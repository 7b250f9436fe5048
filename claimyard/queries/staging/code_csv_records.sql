SELECT $CODE_LIST_FIELDS, file_name AS source_file_name
FROM split_csv_lines
WHERE dataset = 'hcpcs' AND line_no <> 1 AND fields IS NOT NULL
