-- Every customer named in requests: found flag, request count and stored row.
-- key: customer_id
WITH portfolio AS (
  SELECT * FROM policyholders QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
), r AS (SELECT customer_id, count(DISTINCT request_id) AS requests FROM score_requests WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT r.customer_id, p.customer_id IS NOT NULL AS found, r.requests, p.age, p.annual_income, p.health_score, p.has_chronic_disease, p.past_claims_amount, p.bmi, p.policy_type, p.is_high_risk
FROM r LEFT JOIN portfolio p USING (customer_id)
