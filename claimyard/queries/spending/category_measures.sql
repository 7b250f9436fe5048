SELECT claim_month,
    sum(total_claim_lines) FILTER (service_category = 'OP')::BIGINT AS op_claims,
    sum(total_claim_lines) FILTER (service_category = 'RX')::BIGINT AS rx_claims,
    sum(total_claim_lines) FILTER (service_category = 'OTHER')::BIGINT AS other_claims,
    sum(total_paid) FILTER (service_category = 'OP') AS op_paid,
    sum(total_paid) FILTER (service_category = 'RX') AS rx_paid,
    sum(total_paid) FILTER (service_category = 'OTHER') AS other_paid
FROM purged_claims
GROUP BY claim_month
