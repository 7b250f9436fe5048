-- The provider dimension with the number of versions behind each row.
SELECT d.*, versions_seen
FROM provider_dimension d
JOIN (SELECT npi, count(*) AS versions_seen FROM provider_clean GROUP BY npi) seen
    ON seen.npi IS NOT DISTINCT FROM d.npi
