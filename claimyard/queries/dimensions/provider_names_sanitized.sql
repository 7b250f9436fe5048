WITH sanitized AS (
    SELECT npi,
        [provider_first_name, provider_middle_name, provider_last_name_legal_name,
         provider_organization_name_legal_business_name]
        .list_transform(lambda n: trim(regexp_replace(n, '[\p{Cc}\p{Cf}\p{Z}]', ' ', 'g'), ' '))
        .list_transform(lambda n:
            CASE WHEN NOT regexp_full_match(n, '[0-9[:punct:]]+') THEN string_split(n, ',')[1] END)
        .list_transform(lambda n, place: if(place = 4, regexp_replace(n, '^0\d*', ''), n))
        .list_transform(lambda n: regexp_replace(n, '^[[:punct:] ]+', ''))
        .list_transform(lambda n: replace(regexp_replace(n, '[[:punct:]]{2,}', ' ', 'g'), '.', ' '))
        .list_transform(lambda n: nullif(trim(regexp_replace(n, ' +', ' ', 'g'), ' '), ''))
        AS names
    FROM npi_raw
)
SELECT lpad(trim(npi, ' '), 10, '0') AS npi,
    names[1] AS first_name, names[2] AS middle_name, names[3] AS last_name, names[4] AS org_name
FROM sanitized
