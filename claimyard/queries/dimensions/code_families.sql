SELECT hcpcs_code,
    CASE
        WHEN hcpcs_code SIMILAR TO '[A-Z0-9]{2}' THEN 'Modifiers'
        WHEN hcpcs_code SIMILAR TO '\d{4}F' THEN 'CPT-II'
        WHEN hcpcs_code SIMILAR TO '\d{4}T' THEN 'CPT-III'
        WHEN hcpcs_code SIMILAR TO '\d{4}U' THEN 'PLA'
        WHEN hcpcs_code SIMILAR TO '[7R]\d{4}' THEN 'Radiology'
        WHEN hcpcs_code SIMILAR TO '[8P]\d{4}' THEN 'Lab'
        WHEN hcpcs_code SIMILAR TO '\d{5}' THEN 'CPT'
        WHEN hcpcs_code SIMILAR TO 'B\d{4}' THEN 'Enteral/Parenteral'
        WHEN hcpcs_code SIMILAR TO '[EK]\d{4}' THEN 'DME'
        WHEN hcpcs_code SIMILAR TO 'H\d{4}' THEN 'Behavioral Health'
        WHEN hcpcs_code SIMILAR TO 'J\d{4}' THEN 'Drugs'
        WHEN hcpcs_code SIMILAR TO 'L\d{4}' THEN 'Orthotics/Prosthetics'
        WHEN hcpcs_code SIMILAR TO 'S\d{4}' THEN 'Commercial Payer Codes'
        WHEN hcpcs_code SIMILAR TO 'T\d{4}' THEN 'State Program Codes'
        WHEN hcpcs_code SIMILAR TO 'V\d{4}' THEN 'Vision/Hearing'
        WHEN hcpcs_code SIMILAR TO '[CGQ]\d{4}' THEN 'Temporary Codes'
        WHEN hcpcs_code SIMILAR TO '[A-Z]\d{4}' THEN 'HCPCS Level II'
        ELSE 'Invalid Codes'
    END AS code_family
FROM (SELECT DISTINCT hcpcs_code FROM claims_typed)
