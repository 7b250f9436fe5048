-- Each provider takes the smallest label among its neighbours until nothing changes.
WITH RECURSIVE members AS (
    SELECT npi, sum(total_paid) FILTER (provider_role = 'Billing') AS billed
    FROM role_claims JOIN provider_dimension USING (npi)
    GROUP BY npi
), links AS (
    SELECT DISTINCT npi,
        if(provider_role = 'Billing', servicing_provider_npi, billing_provider_npi) AS partner
    FROM role_claims JOIN members USING (npi)
), labels(npi, group_id) USING KEY (npi) AS (
    SELECT npi, npi FROM members
    UNION ALL
    SELECT links.npi, min(labels.group_id)
    FROM labels
    JOIN links ON links.partner = labels.npi
    JOIN recurring.labels own ON own.npi = links.npi
    WHERE labels.group_id < own.group_id
    GROUP BY links.npi
)
SELECT npi, group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size,
    coalesce(sum(billed) OVER (PARTITION BY group_id), 0) AS group_paid
FROM members JOIN labels USING (npi)
