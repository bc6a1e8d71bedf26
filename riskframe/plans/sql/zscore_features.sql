-- Z-scores of the numeric features over complete rows.
-- key: customer_id
WITH portfolio AS (
  SELECT * FROM policyholders QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
), clean AS (
  SELECT customer_id, CAST(CASE WHEN age > 100 THEN 100 ELSE age END AS INTEGER) AS age, annual_income,
         health_score, has_chronic_disease, past_claims_amount, bmi, policy_type, is_high_risk
  FROM portfolio
), c AS (SELECT * FROM clean WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)) AND annual_income IS NOT NULL AND NOT isnan(CAST(annual_income AS DOUBLE)) AND health_score IS NOT NULL AND NOT isnan(CAST(health_score AS DOUBLE)) AND has_chronic_disease IS NOT NULL AND NOT isnan(CAST(has_chronic_disease AS DOUBLE)) AND past_claims_amount IS NOT NULL AND NOT isnan(CAST(past_claims_amount AS DOUBLE)) AND bmi IS NOT NULL AND NOT isnan(CAST(bmi AS DOUBLE)))
SELECT customer_id, CASE WHEN stddev_samp(age) OVER () > 0 THEN (age - avg(age) OVER ()) / stddev_samp(age) OVER () END AS age_z, CASE WHEN stddev_samp(annual_income) OVER () > 0 THEN (annual_income - avg(annual_income) OVER ()) / stddev_samp(annual_income) OVER () END AS annual_income_z, CASE WHEN stddev_samp(health_score) OVER () > 0 THEN (health_score - avg(health_score) OVER ()) / stddev_samp(health_score) OVER () END AS health_score_z, CASE WHEN stddev_samp(has_chronic_disease) OVER () > 0 THEN (has_chronic_disease - avg(has_chronic_disease) OVER ()) / stddev_samp(has_chronic_disease) OVER () END AS has_chronic_disease_z, CASE WHEN stddev_samp(past_claims_amount) OVER () > 0 THEN (past_claims_amount - avg(past_claims_amount) OVER ()) / stddev_samp(past_claims_amount) OVER () END AS past_claims_amount_z, CASE WHEN stddev_samp(bmi) OVER () > 0 THEN (bmi - avg(bmi) OVER ()) / stddev_samp(bmi) OVER () END AS bmi_z FROM c
