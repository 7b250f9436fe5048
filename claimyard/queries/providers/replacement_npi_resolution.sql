-- Chains are walked backwards from their ends, so whatever is never reached lies on a loop.
WITH RECURSIVE links AS (
    SELECT npi, lpad(replacement_npi, 10, '0') AS target
    FROM provider_dimension
    WHERE target <> npi
), reached(npi, final_npi, hops) AS (
    SELECT npi, npi, 0
    FROM (SELECT npi FROM provider_dimension UNION SELECT target FROM links)
    ANTI JOIN links USING (npi)
    UNION ALL
    SELECT links.npi, final_npi, hops + 1
    FROM reached JOIN links ON links.target = reached.npi
)
SELECT p.npi, final_npi, hops,
    CASE WHEN hops IS NULL THEN 'LOOP' WHEN hops = 0 THEN 'CURRENT'
        WHEN last.npi IS NULL THEN 'DANGLING' ELSE 'REPLACED'
    END AS status
FROM provider_dimension p
LEFT JOIN reached ON reached.npi = p.npi
LEFT JOIN provider_dimension last ON last.npi = final_npi
WHERE p.npi IS NOT NULL
