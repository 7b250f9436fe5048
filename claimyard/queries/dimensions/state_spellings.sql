-- Each postal code under both of its spellings: the code itself and the name.
SELECT state_abbr, unnest([state_abbr, state_name]) AS spelling
FROM state_reference
