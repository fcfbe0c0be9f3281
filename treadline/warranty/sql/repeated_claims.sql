SELECT
    claim_id, customer_id, product_id, reimbursed_amount,
    lag(claim_id) OVER same_case AS previous_claim_id,
    (claim_date - lag(claim_date) OVER same_case)::INT AS days_apart
FROM warranty_claims
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND claim_date IS NOT NULL
WINDOW same_case AS (PARTITION BY customer_id, product_id, claim_reason ORDER BY claim_date, claim_id)
QUALIFY days_apart <= 7
