SELECT fresh.*,
    CASE WHEN stale.data_quality_flag IS NULL THEN 'INSERTED'
        WHEN stale IS DISTINCT FROM fresh THEN 'UPDATED'
        ELSE 'UNCHANGED'
    END AS change_type
FROM updated_providers fresh
LEFT JOIN located_providers stale ON stale.npi IS NOT DISTINCT FROM fresh.npi
