-- Portfolio size and high-risk percentage.
-- key: none
WITH portfolio AS (
  SELECT * FROM policyholders QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
)
SELECT count(*) AS customers, 100.0 * avg(is_high_risk) AS high_risk_pct FROM portfolio
