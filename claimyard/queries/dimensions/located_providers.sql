-- The provider dimension with its three state columns.
SELECT d.*,
    practice.state_abbr AS practice_state_us,
    mailing.state_abbr AS mailing_state_us,
    coalesce(practice.state_abbr, mailing.state_abbr) AS provider_state_us
FROM provider_dimension d
LEFT JOIN state_spellings practice ON practice.spelling = upper(d.practice_state)
LEFT JOIN state_spellings mailing ON mailing.spelling = upper(d.mailing_state)
