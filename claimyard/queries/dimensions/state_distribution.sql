SELECT provider_state_us, count(*) AS providers,
    if(provider_state_us NOT IN ('AK', 'HI', 'DC', 'PR', 'VI', 'GU', 'AS', 'MP', 'AE', 'AA', 'AP'),
        1, 0) AS is_continental_us
FROM located_providers
GROUP BY provider_state_us
