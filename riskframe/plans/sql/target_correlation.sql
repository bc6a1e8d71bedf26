-- Correlation of each numeric feature with the label.
-- key: feature
WITH portfolio AS (
  SELECT * FROM policyholders QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
), clean AS (
  SELECT customer_id, CAST(CASE WHEN age > 100 THEN 100 ELSE age END AS INTEGER) AS age, annual_income,
         health_score, has_chronic_disease, past_claims_amount, bmi, policy_type, is_high_risk
  FROM portfolio
)
  SELECT 'age' AS feature, CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS corr FROM (SELECT CASE WHEN isnan(CAST(age AS DOUBLE)) THEN NULL ELSE CAST(age AS DOUBLE) END AS y, CAST(is_high_risk AS DOUBLE) AS x FROM clean)
  UNION ALL SELECT 'annual_income' AS feature, CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS corr FROM (SELECT CASE WHEN isnan(CAST(annual_income AS DOUBLE)) THEN NULL ELSE CAST(annual_income AS DOUBLE) END AS y, CAST(is_high_risk AS DOUBLE) AS x FROM clean)
  UNION ALL SELECT 'health_score' AS feature, CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS corr FROM (SELECT CASE WHEN isnan(CAST(health_score AS DOUBLE)) THEN NULL ELSE CAST(health_score AS DOUBLE) END AS y, CAST(is_high_risk AS DOUBLE) AS x FROM clean)
  UNION ALL SELECT 'has_chronic_disease' AS feature, CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS corr FROM (SELECT CASE WHEN isnan(CAST(has_chronic_disease AS DOUBLE)) THEN NULL ELSE CAST(has_chronic_disease AS DOUBLE) END AS y, CAST(is_high_risk AS DOUBLE) AS x FROM clean)
  UNION ALL SELECT 'past_claims_amount' AS feature, CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS corr FROM (SELECT CASE WHEN isnan(CAST(past_claims_amount AS DOUBLE)) THEN NULL ELSE CAST(past_claims_amount AS DOUBLE) END AS y, CAST(is_high_risk AS DOUBLE) AS x FROM clean)
  UNION ALL SELECT 'bmi' AS feature, CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS corr FROM (SELECT CASE WHEN isnan(CAST(bmi AS DOUBLE)) THEN NULL ELSE CAST(bmi AS DOUBLE) END AS y, CAST(is_high_risk AS DOUBLE) AS x FROM clean)
