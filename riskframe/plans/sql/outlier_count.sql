-- Customers whose stored age is above 100.
-- key: column_name
WITH portfolio AS (
  SELECT * FROM policyholders QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
)
SELECT 'age' AS column_name, CAST(100 AS INTEGER) AS cap, count(*) FILTER (WHERE age > 100) AS outliers FROM portfolio
