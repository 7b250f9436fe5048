SELECT row_number() OVER (ORDER BY claim_volume DESC, legacy_id)::INTEGER AS position, *
FROM legacy_servicing_dimension
QUALIFY position <= 10
