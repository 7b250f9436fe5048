-- The quarantine's history after four loads, without their load times.
WITH entries AS (
    SELECT 1 AS load_no, source_file_name, false AS is_line FROM quarantine_entries
    UNION ALL SELECT unnest([2, 4]), source_file_name, false FROM restated_entries
    UNION ALL SELECT 3, source_file_name, false FROM landed_entries
    UNION ALL SELECT 3, source_file_name, true FROM malformed_csv_lines WHERE dataset = 'claims'
)
SELECT load_no, source_file_name, 'STRUCTURAL_ERROR' AS error_category,
    count(*) AS rejected_rows,
    count(*) FILTER (is_line) AS malformed_lines,
    (sum(count(*)) OVER (PARTITION BY load_no))::BIGINT AS load_rejected_rows,
    (sum(count(*)) OVER (ORDER BY load_no))::BIGINT AS quarantine_rows
FROM entries
GROUP BY load_no, source_file_name
