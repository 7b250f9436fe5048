SELECT npi, practice_state, mailing_state, practice_state_us, mailing_state_us, provider_state_us
FROM located_providers
