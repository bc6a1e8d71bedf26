-- Bias-adjusted sample skewness of annual income and past claims.
-- key: column_name
WITH portfolio AS (
  SELECT * FROM policyholders QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
), v AS (
  SELECT 'annual_income' AS column_name, annual_income AS x FROM portfolio WHERE annual_income IS NOT NULL AND NOT isnan(annual_income)
  UNION ALL SELECT 'past_claims_amount' AS column_name, past_claims_amount AS x FROM portfolio WHERE past_claims_amount IS NOT NULL AND NOT isnan(past_claims_amount)
), m AS (SELECT column_name, x - avg(x) OVER (PARTITION BY column_name) AS d FROM v)
SELECT column_name, count(*) AS n,
       CASE WHEN count(*) < 3 THEN NULL WHEN avg(d * d) = 0 THEN 0.0
            ELSE sqrt(count(*) * (count(*) - 1.0)) / (count(*) - 2.0) * avg(d * d * d) / pow(avg(d * d), 1.5) END AS skewness
FROM m GROUP BY column_name
