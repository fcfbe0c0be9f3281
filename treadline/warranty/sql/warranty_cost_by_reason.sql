SELECT
    year(claim_date)::INT AS claim_year, category, claim_reason,
    count(*) AS claim_count,
    count(*) FILTER (resolution = 'Approved') AS approved,
    count(*) FILTER (resolution = 'Denied') AS denied,
    count(*) FILTER (resolution = 'Partial credit') AS "partial",
    claim_count - approved - denied - "partial" AS other,
    coalesce(sum(reimbursed_amount), 0)::DECIMAL(22, 2) AS reimbursed,
    coalesce(sum(reimbursed_amount) FILTER (resolution = 'Denied'), 0)::DECIMAL(22, 2) AS reimbursed_when_denied
FROM warranty_claims
LEFT JOIN products USING (product_id)
GROUP BY claim_year, category, claim_reason
