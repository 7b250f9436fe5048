WITH dated AS (
    SELECT *,
        list_transform([trim(act_eff_dt, ' '), trim(term_dt, ' ')], lambda text: try_strptime(
            CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}|\d{8}')
                AND NOT regexp_matches(text, '^0000|/0000$') THEN text END,
            ['%Y-%m-%d', '%m/%d/%Y', '%Y%m%d']
        )::DATE) AS dates
    FROM hcpcs_raw
)
SELECT
    upper(trim(hcpc, ' ')) AS hcpcs_code,
    trim(long_description, ' ') AS description,
    trim(short_description, ' ') AS short_description,
    trim(action_cd, ' ') AS status,
    dates[1] AS effective_date,
    dates[2] AS termination_date
FROM dated
WHERE hcpc IS NOT NULL
