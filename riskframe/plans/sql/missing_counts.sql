-- Missing values (null, or NaN in a double column) per column, only columns with some.
-- key: column_name
WITH portfolio AS (
  SELECT * FROM policyholders QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
), m AS (
  SELECT 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS missing FROM portfolio
  UNION ALL SELECT 'age' AS column_name, count(*) FILTER (WHERE age IS NULL) AS missing FROM portfolio
  UNION ALL SELECT 'annual_income' AS column_name, count(*) FILTER (WHERE annual_income IS NULL OR isnan(annual_income)) AS missing FROM portfolio
  UNION ALL SELECT 'health_score' AS column_name, count(*) FILTER (WHERE health_score IS NULL OR isnan(health_score)) AS missing FROM portfolio
  UNION ALL SELECT 'has_chronic_disease' AS column_name, count(*) FILTER (WHERE has_chronic_disease IS NULL) AS missing FROM portfolio
  UNION ALL SELECT 'past_claims_amount' AS column_name, count(*) FILTER (WHERE past_claims_amount IS NULL OR isnan(past_claims_amount)) AS missing FROM portfolio
  UNION ALL SELECT 'bmi' AS column_name, count(*) FILTER (WHERE bmi IS NULL OR isnan(bmi)) AS missing FROM portfolio
  UNION ALL SELECT 'policy_type' AS column_name, count(*) FILTER (WHERE policy_type IS NULL) AS missing FROM portfolio
  UNION ALL SELECT 'is_high_risk' AS column_name, count(*) FILTER (WHERE is_high_risk IS NULL) AS missing FROM portfolio
)
SELECT * FROM m WHERE missing > 0
