SELECT billing_provider_npi, servicing_provider_npi, count(*) AS n_rows,
    any_value(short.n_rows) AS short_servicing_rows
FROM unpadded_identifiers
LEFT JOIN short_servicing_ids short USING (servicing_provider_npi)
WHERE length(billing_provider_npi) <> 10 OR length(servicing_provider_npi) <> 10
GROUP BY ALL
