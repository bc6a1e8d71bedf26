-- Each customer's capped age and half-open age band.
-- key: customer_id
WITH portfolio AS (
  SELECT * FROM policyholders QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
), clean AS (
  SELECT customer_id, CAST(CASE WHEN age > 100 THEN 100 ELSE age END AS INTEGER) AS age, annual_income,
         health_score, has_chronic_disease, past_claims_amount, bmi, policy_type, is_high_risk
  FROM portfolio
)
SELECT customer_id, age, CASE WHEN age >= 18 AND age < 40 THEN '18-40' WHEN age >= 40 AND age < 60 THEN '40-60' WHEN age >= 60 AND age < 100 THEN '60-100' END AS band FROM clean
