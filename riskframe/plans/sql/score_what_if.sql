-- Every customer under every scenario: score before and after.
-- key: customer_id, scenario
WITH portfolio AS (
  SELECT * FROM policyholders QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
), w AS (SELECT p.customer_id, s.scenario, coalesce(s.age, p.age) AS age, coalesce(s.annual_income, p.annual_income) AS annual_income,
  coalesce(s.health_score, p.health_score) AS health_score, coalesce(s.has_chronic_disease, p.has_chronic_disease) AS has_chronic_disease,
  coalesce(s.past_claims_amount, p.past_claims_amount) AS past_claims_amount, coalesce(s.bmi, p.bmi) AS bmi, coalesce(s.policy_type, p.policy_type) AS policy_type
  FROM portfolio p CROSS JOIN what_if_scenarios s
  UNION ALL SELECT customer_id, NULL, age, annual_income, health_score, has_chronic_disease, past_claims_amount, bmi, policy_type FROM portfolio),
terms AS (SELECT term, position, CAST(centre AS DOUBLE) AS centre, CAST(scale AS DOUBLE) AS scale, CAST(weight AS DOUBLE) AS weight, CAST(fill_value AS DOUBLE) AS fill_value FROM risk_model_terms),
v AS (SELECT w.customer_id, w.scenario, t.position, t.weight * (CASE WHEN starts_with(t.term, 'policy_type_') THEN CASE WHEN w.policy_type = substr(t.term, 13) THEN 1.0 ELSE 0.0 END
  ELSE coalesce(CASE t.term WHEN 'age' THEN CASE WHEN w.age > 100 THEN 100.0 ELSE CAST(w.age AS DOUBLE) END
    WHEN 'annual_income' THEN CASE WHEN isnan(w.annual_income) THEN NULL ELSE w.annual_income END
    WHEN 'health_score' THEN CASE WHEN isnan(w.health_score) THEN NULL ELSE w.health_score END
    WHEN 'has_chronic_disease' THEN CAST(w.has_chronic_disease AS DOUBLE)
    WHEN 'past_claims_amount' THEN CASE WHEN isnan(w.past_claims_amount) THEN NULL ELSE w.past_claims_amount END
    WHEN 'bmi' THEN CASE WHEN isnan(w.bmi) THEN NULL ELSE w.bmi END END, t.fill_value) END - t.centre) / t.scale AS c
  FROM w, terms t WHERE t.term <> 'intercept'),
s AS (SELECT customer_id, scenario, 1.0 / (1.0 + exp(-list_reduce(list_prepend((SELECT weight FROM terms WHERE term = 'intercept'), list(c ORDER BY position)), lambda a, b: a + b))) AS score FROM v GROUP BY customer_id, scenario)
SELECT s.customer_id, s.scenario, b.score AS base_score, s.score AS what_if_score, s.score - b.score AS delta FROM s JOIN s b ON b.customer_id = s.customer_id AND b.scenario IS NULL WHERE s.scenario IS NOT NULL
