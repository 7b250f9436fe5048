SELECT *
FROM hcpcs_clean
QUALIFY 1 = row_number() OVER (
    PARTITION BY hcpcs_code
    ORDER BY effective_date DESC NULLS LAST, description, short_description, status,
        termination_date
)
