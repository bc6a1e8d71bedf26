-- Mean health score per label value.
-- key: is_high_risk
WITH portfolio AS (
  SELECT * FROM policyholders QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
)
SELECT is_high_risk, count(health_score) AS n, avg(health_score) AS mean_health FROM portfolio GROUP BY is_high_risk
