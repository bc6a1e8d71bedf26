-- Numeric features with missing values replaced by exact medians.
-- key: customer_id
WITH portfolio AS (
  SELECT * FROM policyholders QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
), clean AS (
  SELECT customer_id, CAST(CASE WHEN age > 100 THEN 100 ELSE age END AS INTEGER) AS age, annual_income,
         health_score, has_chronic_disease, past_claims_amount, bmi, policy_type, is_high_risk
  FROM portfolio
), m AS (SELECT median(CASE WHEN isnan(CAST(age AS DOUBLE)) THEN NULL ELSE CAST(age AS DOUBLE) END) AS m_age, median(CASE WHEN isnan(CAST(annual_income AS DOUBLE)) THEN NULL ELSE CAST(annual_income AS DOUBLE) END) AS m_annual_income, median(CASE WHEN isnan(CAST(health_score AS DOUBLE)) THEN NULL ELSE CAST(health_score AS DOUBLE) END) AS m_health_score, median(CASE WHEN isnan(CAST(has_chronic_disease AS DOUBLE)) THEN NULL ELSE CAST(has_chronic_disease AS DOUBLE) END) AS m_has_chronic_disease, median(CASE WHEN isnan(CAST(past_claims_amount AS DOUBLE)) THEN NULL ELSE CAST(past_claims_amount AS DOUBLE) END) AS m_past_claims_amount, median(CASE WHEN isnan(CAST(bmi AS DOUBLE)) THEN NULL ELSE CAST(bmi AS DOUBLE) END) AS m_bmi FROM clean)
SELECT customer_id, CASE WHEN age IS NULL OR isnan(CAST(age AS DOUBLE)) THEN m_age ELSE CAST(age AS DOUBLE) END AS age, CASE WHEN annual_income IS NULL OR isnan(CAST(annual_income AS DOUBLE)) THEN m_annual_income ELSE CAST(annual_income AS DOUBLE) END AS annual_income, CASE WHEN health_score IS NULL OR isnan(CAST(health_score AS DOUBLE)) THEN m_health_score ELSE CAST(health_score AS DOUBLE) END AS health_score, CASE WHEN has_chronic_disease IS NULL OR isnan(CAST(has_chronic_disease AS DOUBLE)) THEN m_has_chronic_disease ELSE CAST(has_chronic_disease AS DOUBLE) END AS has_chronic_disease, CASE WHEN past_claims_amount IS NULL OR isnan(CAST(past_claims_amount AS DOUBLE)) THEN m_past_claims_amount ELSE CAST(past_claims_amount AS DOUBLE) END AS past_claims_amount, CASE WHEN bmi IS NULL OR isnan(CAST(bmi AS DOUBLE)) THEN m_bmi ELSE CAST(bmi AS DOUBLE) END AS bmi FROM clean, m
