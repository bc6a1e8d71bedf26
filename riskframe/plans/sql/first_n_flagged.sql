-- The first five labelled high-risk customers by number.
-- key: rank
WITH portfolio AS (
  SELECT * FROM policyholders QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
)
SELECT CAST(row_number() OVER (ORDER BY customer_id) AS INTEGER) AS rank, customer_id FROM portfolio WHERE is_high_risk = 1 ORDER BY customer_id LIMIT 5
