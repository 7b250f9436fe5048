SELECT *
FROM (VALUES
    (1, 'ED', 'Emergency Department'), (2, 'IP', 'Inpatient'), (3, 'OP', 'Outpatient'),
    (4, 'RX', 'Pharmacy'), (5, 'OTHER', 'Uncategorized')
) categories(category_key, service_category, category_description)
