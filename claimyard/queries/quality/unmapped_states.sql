SELECT address_kind, state_text, count(*) AS providers,
    count(*) - count(provider_state_us) AS providers_without_state
FROM (
    SELECT 'practice' AS address_kind, practice_state AS state_text, provider_state_us
    FROM provider_states WHERE practice_state_us IS NULL
    UNION ALL
    SELECT 'mailing', mailing_state, provider_state_us
    FROM provider_states WHERE mailing_state_us IS NULL
)
GROUP BY ALL
