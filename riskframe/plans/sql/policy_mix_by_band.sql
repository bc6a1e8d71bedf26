-- Share of each policy type within every age band and chronic group, with its high-risk percentage.
-- key: band, has_chronic_disease, policy_type
WITH portfolio AS (
  SELECT * FROM policyholders QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
), clean AS (
  SELECT customer_id, CAST(CASE WHEN age > 100 THEN 100 ELSE age END AS INTEGER) AS age, annual_income,
         health_score, has_chronic_disease, past_claims_amount, bmi, policy_type, is_high_risk
  FROM portfolio
), g AS (
  SELECT CASE WHEN age >= 18 AND age < 40 THEN '18-40' WHEN age >= 40 AND age < 60 THEN '40-60' WHEN age >= 60 AND age < 100 THEN '60-100' END AS band,
         has_chronic_disease, policy_type, count(*) AS customers, 100.0 * avg(is_high_risk) AS rate_pct
  FROM clean WHERE policy_type IS NOT NULL GROUP BY ALL
)
SELECT band, has_chronic_disease, policy_type, customers, 100.0 * customers / sum(customers) OVER (PARTITION BY band, has_chronic_disease) AS share_pct, rate_pct
FROM g WHERE band IS NOT NULL
