-- Each code's paid amounts per claim in order, from which the price quantiles are estimated.
SELECT hcpcs_code, list_sort(list(total_paid / total_claim_lines)) AS prices
FROM purged_claims
WHERE hcpcs_code <> '' AND total_paid IS NOT NULL AND total_claim_lines > 0
GROUP BY hcpcs_code
