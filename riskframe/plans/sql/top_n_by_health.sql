-- The five labelled high-risk customers with the lowest health.
-- key: rank
WITH portfolio AS (
  SELECT * FROM policyholders QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
)
SELECT CAST(row_number() OVER (ORDER BY health_score, customer_id) AS INTEGER) AS rank, customer_id, health_score FROM portfolio WHERE is_high_risk = 1 AND health_score IS NOT NULL ORDER BY health_score, customer_id LIMIT 5
