WITH dated AS (
    SELECT * REPLACE (nullif(trim(entity_type_code, ' '), '') AS entity_type_code),
        list_transform(
            [trim(provider_enumeration_date, ' '), trim(last_update_date, ' ')],
            lambda text: try_strptime(
                CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}|\d{8}')
                    AND NOT regexp_matches(text, '^0000|/0000$') THEN text END,
                ['%Y-%m-%d', '%m/%d/%Y', '%Y%m%d']
            )::DATE
        ) AS dates
    FROM named_registry
)
SELECT
    npi,
    entity_type_code,
    nullif(trim(replacement_npi, ' '), '') AS replacement_npi,
    org_name, last_name, first_name, middle_name,
    nullif(trim(provider_credential_text, ' '), '') AS credentials,
    full_name,
    CASE entity_type_code WHEN '1' THEN 'Individual' WHEN '2' THEN 'Organization' END
        AS provider_type,
    provider_display_name,
    data_quality_flag,
    nullif(trim(provider_business_mailing_address_city_name, ' '), '') AS mailing_city,
    nullif(trim(provider_business_mailing_address_state_name, ' '), '') AS mailing_state,
    nullif(regexp_extract(provider_business_mailing_address_postal_code, '^(\d{5})\d{0,4}$', 1), '')
        AS mailing_zip,
    nullif(trim(provider_business_practice_location_address_city_name, ' '), '') AS practice_city,
    nullif(trim(provider_business_practice_location_address_state_name, ' '), '') AS practice_state,
    nullif(regexp_extract(
        provider_business_practice_location_address_postal_code, '^(\d{5})\d{0,4}$', 1
    ), '') AS practice_zip,
    dates[1] AS enumeration_date,
    dates[2] AS last_update_date,
    nullif(trim(provider_sex_code, ' '), '') AS gender,
    nullif(trim(healthcare_provider_taxonomy_code_1, ' '), '') AS primary_taxonomy_code
FROM dated
WHERE coalesce(first_name, last_name, org_name, entity_type_code) IS NOT NULL
