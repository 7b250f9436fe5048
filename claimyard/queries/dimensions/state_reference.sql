SELECT *
FROM (VALUES $JURISDICTIONS) states(state_abbr, state_name)
