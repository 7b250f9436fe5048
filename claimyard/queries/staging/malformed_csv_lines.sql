SELECT dataset, file_name AS source_file_name, line_text
FROM split_csv_lines
WHERE line_no <> 1 AND fields IS NULL
