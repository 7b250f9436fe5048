-- Every registry row with its padded number and its cleaned names.
WITH stripped AS (
    SELECT *,
        list_transform(
            [provider_first_name, provider_middle_name, provider_last_name_legal_name,
             provider_organization_name_legal_business_name],
            lambda name, place: CASE
                WHEN regexp_full_match(name, '[0-9[:punct:]]+') THEN NULL
                WHEN place = 4 AND regexp_matches(name, '^ *0+[A-Za-z]')
                    THEN ltrim(trim(name, ' '), '0')
                ELSE regexp_replace(trim(name, ' '), '^[[:punct:]]+', '')
            END
        ) AS stems
    FROM npi_raw
), cleaned AS (
    SELECT *,
        list_transform(stems, lambda stem:
            nullif(split_part(regexp_replace(stem, '[[:punct:]]{2,}', ' ', 'g'), ',', 1), '')
        ) AS names
    FROM stripped
)
SELECT * REPLACE (lpad(trim(npi, ' '), 10, '0') AS npi),
    names[1] AS first_name, names[2] AS middle_name, names[3] AS last_name, names[4] AS org_name,
    CASE WHEN names[1] IS NOT NULL THEN trim(concat_ws(' ', names[1], names[2], names[3]), ' ') END
        AS full_name,
    coalesce(full_name, org_name, 'Unknown Organization') AS provider_display_name,
    if(full_name IS NULL AND org_name IS NULL, 'NAME_MISSING_ORG', 'VALID') AS data_quality_flag
FROM cleaned
