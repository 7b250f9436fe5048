SELECT search_text, npi, provider_display_name, provider_type, provider_state_us
FROM (
    SELECT *, unnest(['1271828187', 'home care', 'o''', 'vro_sk']) AS search_text
    FROM located_providers
)
WHERE npi = search_text OR contains(upper(provider_display_name), upper(search_text))
