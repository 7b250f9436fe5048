WITH slots AS (
    SELECT npi,
        list_value(*COLUMNS('^healthcare_provider_taxonomy_code_')) AS texts,
        list_value(*COLUMNS('^healthcare_provider_primary_taxonomy_switch_')) AS switches
    FROM npi_raw
), trimmed AS (
    SELECT *, list_transform(texts, lambda text: nullif(trim(text, ' '), '')) AS codes
    FROM slots
), chosen AS (
    SELECT *,
        coalesce(
            list_filter(range(1, 16), lambda n: switches[n] = 'Y' AND codes[n] IS NOT NULL)[1],
            CASE WHEN codes[1] IS NOT NULL THEN 1 END
        )::INTEGER AS taxonomy_slot
    FROM trimmed
)
SELECT lpad(trim(npi, ' '), 10, '0') AS npi, taxonomy_slot,
    codes[taxonomy_slot] AS primary_taxonomy_code
FROM chosen
