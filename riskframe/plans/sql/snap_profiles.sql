-- Stored customers snapped to the form widgets' steps and ranges.
-- key: customer_id
WITH portfolio AS (
  SELECT * FROM policyholders QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
), clean AS (
  SELECT customer_id, CAST(CASE WHEN age > 100 THEN 100 ELSE age END AS INTEGER) AS age, annual_income,
         health_score, has_chronic_disease, past_claims_amount, bmi, policy_type, is_high_risk
  FROM portfolio
), m AS (SELECT median(annual_income) FILTER (WHERE NOT isnan(annual_income)) AS inc, min(age) AS amin, max(age) AS amax FROM clean),
s AS (SELECT c.*, round_even(CAST(c.age AS DOUBLE), 0) AS a, 100 * round_even(CASE WHEN c.annual_income IS NULL OR isnan(c.annual_income) THEN m.inc ELSE c.annual_income END / 100, 0) AS i,
      round_even(c.health_score, 0) AS h, 0.5 * round_even(c.bmi / 0.5, 0) AS b, 10 * round_even(c.past_claims_amount / 10, 0) AS pc, m.amin, m.amax FROM clean c, m)
SELECT customer_id, CAST(CASE WHEN a < amin THEN amin WHEN a > amax THEN amax ELSE a END AS INTEGER) AS age,
       CASE WHEN i < 0 THEN 0.0 WHEN i > 12000 THEN 12000.0 ELSE i END AS annual_income,
       CASE WHEN h < 0 THEN 0.0 WHEN h > 100 THEN 100.0 ELSE h END AS health_score, has_chronic_disease <> 0 AS has_chronic_disease,
       CASE WHEN pc < 0 THEN 0.0 WHEN pc > 2000 THEN 2000.0 ELSE pc END AS past_claims_amount,
       CASE WHEN b < 10 THEN 10.0 WHEN b > 50 THEN 50.0 ELSE b END AS bmi, policy_type FROM s
