SELECT * EXCLUDE (source_file_name, received_at, accepted)
FROM typed_deliveries
WHERE accepted
