SELECT *
FROM provider_clean
QUALIFY 1 = row_number() OVER (
    PARTITION BY npi
    ORDER BY last_update_date DESC NULLS LAST, enumeration_date DESC NULLS LAST,
        credentials, data_quality_flag, entity_type_code, first_name, full_name, gender, last_name,
        mailing_city, mailing_state, mailing_zip, middle_name, org_name, practice_city,
        practice_state, practice_zip, primary_taxonomy_code, provider_display_name, provider_type,
        replacement_npi
)
