SELECT servicing_provider_npi, count(*) AS n_rows
FROM unpadded_identifiers
WHERE length(servicing_provider_npi) < 10
GROUP BY ALL
