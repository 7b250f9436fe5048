-- Every landed line that is not blank, with its values; they are null for a malformed line.
WITH doubled_quotes AS (
    SELECT 'claims' AS dataset, 7 AS width, * FROM claims_csv
    UNION ALL
    SELECT 'hcpcs', 48, * FROM hcpcs_csv
), cut AS (
    SELECT *,
        regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),') AS pieces,
        list_transform(pieces, lambda piece:
            CASE WHEN piece[1] = '"' THEN replace(piece[2:-3], '""', '"') ELSE left(piece, -1) END
        ) AS texts
    FROM doubled_quotes
    UNION ALL
    SELECT 'provider', 330, *,
        regexp_extract_all(line_text || ',', '( *"([^"\\]|\\.)*" *|([^",\\]|\\.)*),') AS pieces,
        list_transform(pieces, lambda piece: regexp_replace(
            regexp_extract(piece, '^ *"?((?:[^"\\]|\\.)*?)"? *,$', 1), '\\(.)', '\1', 'g'
        ))
    FROM npi_csv
)
SELECT dataset, file_name, line_no, line_text,
    CASE WHEN len(pieces) = width AND array_to_string(pieces, '') = line_text || ',' THEN
        list_transform(texts, lambda text: CASE WHEN text NOT IN ('', 'NULL', 'null') THEN text END)
    END AS fields
FROM cut
WHERE trim(line_text, ' ') <> ''
