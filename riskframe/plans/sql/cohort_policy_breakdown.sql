-- Customers and high-risk percentage per cohort and policy type.
-- key: cohort_id, policy_type
WITH portfolio AS (
  SELECT * FROM policyholders QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
), clean AS (
  SELECT customer_id, CAST(CASE WHEN age > 100 THEN 100 ELSE age END AS INTEGER) AS age, annual_income,
         health_score, has_chronic_disease, past_claims_amount, bmi, policy_type, is_high_risk
  FROM portfolio
), members AS (SELECT f.cohort_id, s.* FROM clean s JOIN cohort_filters f ON s.age >= f.age_min AND s.age <= f.age_max AND s.health_score >= f.health_min AND s.health_score <= f.health_max)
SELECT cohort_id, policy_type, count(*) AS customers, 100.0 * avg(is_high_risk) AS rate_pct FROM members WHERE policy_type IS NOT NULL GROUP BY cohort_id, policy_type
