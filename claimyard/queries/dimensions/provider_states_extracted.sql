WITH spellings AS (
    SELECT * FROM state_spellings
    UNION ALL
    VALUES ('VI', 'USVI'), ('VI', 'ST CROIX'), ('VI', 'ST THOMAS'), ('PR', 'P RICO')
), texts AS (
    SELECT DISTINCT unnest([practice_state, mailing_state]) AS text FROM provider_dimension
), pieces AS (
    SELECT text, unnest(string_split(upper(text), ',')) AS piece,
        generate_subscripts(string_split(text, ','), 1) AS place
    FROM texts
), found AS (
    SELECT text, arg_max(state_abbr, place) AS code
    FROM pieces JOIN spellings ON spelling = trim(piece, ' ')
    GROUP BY text
)
SELECT npi, practice_state, mailing_state,
    practice.code AS practice_state_us,
    mailing.code AS mailing_state_us,
    coalesce(practice.code, mailing.code) AS provider_state_us
FROM provider_dimension
LEFT JOIN found practice ON practice.text = practice_state
LEFT JOIN found mailing ON mailing.text = mailing_state
