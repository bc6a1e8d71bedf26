-- Customers and high-risk percentage per exact policy type.
-- key: policy_type
WITH portfolio AS (
  SELECT * FROM policyholders QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
)
SELECT policy_type, count(*) AS customers, 100.0 * avg(is_high_risk) AS rate_pct FROM portfolio WHERE policy_type IS NOT NULL GROUP BY policy_type
