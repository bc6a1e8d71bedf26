-- Features and label of the high-risk customers without a missing feature.
-- key: customer_id
SELECT DISTINCT customer_id, CAST(CASE WHEN age > 100 THEN 100 ELSE age END AS INTEGER) AS age, annual_income, health_score,
       has_chronic_disease, past_claims_amount, bmi, policy_type, is_high_risk
FROM policyholders
WHERE is_high_risk = 1 AND age IS NOT NULL AND has_chronic_disease IS NOT NULL AND policy_type IS NOT NULL
  AND NOT isnan(coalesce(annual_income, 'nan')) AND NOT isnan(coalesce(health_score, 'nan'))
  AND NOT isnan(coalesce(past_claims_amount, 'nan')) AND NOT isnan(coalesce(bmi, 'nan'))
