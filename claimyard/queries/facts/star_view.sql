SELECT f.*, d.year, d.quarter, d.year_month_text, d.month_name_year,
    c.category_key, c.category_description, l.provider_category AS legacy_category
FROM spending_fact f
JOIN date_dimension d ON d.date_key = f.claim_month
JOIN service_category_dimension c ON c.service_category = f.service_category
LEFT JOIN legacy_servicing_dimension l ON l.legacy_id = f.servicing_provider_npi
