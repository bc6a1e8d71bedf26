-- Template explanation of every distinct request's decision.
-- key: request_id
WITH portfolio AS (
  SELECT * FROM policyholders QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
), clean AS (
  SELECT customer_id, CAST(CASE WHEN age > 100 THEN 100 ELSE age END AS INTEGER) AS age, annual_income,
         health_score, has_chronic_disease, past_claims_amount, bmi, policy_type, is_high_risk
  FROM portfolio
), defaults AS (
  SELECT floor(median(annual_income) FILTER (WHERE NOT isnan(annual_income))) AS income,
         (SELECT min(policy_type) FROM portfolio WHERE policy_type IS NOT NULL) AS policy
  FROM clean
), requests AS (
  SELECT DISTINCT * FROM score_requests
), completed AS (
  SELECT request_id, customer_id, CAST(coalesce(age, 45) AS INTEGER) AS age,
         CASE WHEN annual_income IS NULL OR isnan(annual_income) THEN (SELECT income FROM defaults) ELSE annual_income END AS annual_income,
         coalesce(health_score, 60.0) AS health_score, CAST(coalesce(has_chronic_disease, 0) AS INTEGER) AS has_chronic_disease,
         coalesce(past_claims_amount, 150.0) AS past_claims_amount, coalesce(bmi, 25.0) AS bmi,
         coalesce(policy_type, (SELECT policy FROM defaults)) AS policy_type, coalesce(decision_threshold, 0.5) AS threshold
  FROM requests
), terms AS (
  SELECT term, position, CAST(centre AS DOUBLE) AS centre, CAST(scale AS DOUBLE) AS scale,
         CAST(weight AS DOUBLE) AS weight, CAST(fill_value AS DOUBLE) AS fill_value
  FROM risk_model_terms
), term_values AS (
  SELECT c.request_id, t.term, t.position, t.weight, t.centre, t.scale,
         CASE WHEN starts_with(t.term, 'policy_type_')
              THEN CASE WHEN c.policy_type = substr(t.term, 13) THEN 1.0 ELSE 0.0 END
              ELSE coalesce(CASE t.term
                WHEN 'age' THEN CASE WHEN c.age > 100 THEN 100.0 ELSE CAST(c.age AS DOUBLE) END
                WHEN 'annual_income' THEN CASE WHEN isnan(c.annual_income) THEN NULL ELSE c.annual_income END
                WHEN 'health_score' THEN CASE WHEN isnan(c.health_score) THEN NULL ELSE c.health_score END
                WHEN 'has_chronic_disease' THEN CAST(c.has_chronic_disease AS DOUBLE)
                WHEN 'past_claims_amount' THEN CASE WHEN isnan(c.past_claims_amount) THEN NULL ELSE c.past_claims_amount END
                WHEN 'bmi' THEN CASE WHEN isnan(c.bmi) THEN NULL ELSE c.bmi END
              END, t.fill_value) END AS value
  FROM completed c, terms t
  WHERE t.term <> 'intercept'
), term_contributions AS (
  SELECT *, weight * (value - centre) / scale AS contribution FROM term_values
), scores AS (
  SELECT request_id, 1.0 / (1.0 + exp(-list_reduce(list_prepend((SELECT weight FROM terms WHERE term = 'intercept'),
         list(contribution ORDER BY position)), lambda a, b: a + b))) AS score
  FROM term_contributions GROUP BY request_id
),
ranked AS (SELECT request_id, term, row_number() OVER (PARTITION BY request_id ORDER BY abs(contribution) DESC, position) AS r FROM term_contributions),
d AS (SELECT request_id, max(term) FILTER (WHERE r = 1) AS top_driver, max(term) FILTER (WHERE r = 2) AS second_driver FROM ranked GROUP BY request_id),
v AS (SELECT c.request_id, s.score, c.threshold, s.score >= c.threshold AS flagged FROM completed c JOIN scores s USING (request_id))
SELECT v.request_id, CASE WHEN flagged THEN 'HIGH-RISK' ELSE 'LOW-RISK' END AS verdict, top_driver, second_driver,
  'This customer is classified **' || CASE WHEN flagged THEN 'HIGH-RISK' ELSE 'LOW-RISK' END || '** with a model risk score of **'
  || CAST(CAST(round_even(score * 100, 0) AS BIGINT) AS VARCHAR) || '%** (decision threshold '
  || CAST(CAST(round_even(threshold * 100, 0) AS BIGINT) AS VARCHAR) || '%). The score is driven mainly by **' || top_driver
  || '** and **' || second_driver || '**. Overall the profile sits in the ' || CASE WHEN flagged THEN 'elevated' ELSE 'acceptable' END
  || ' range. Suggested next step: ' || CASE WHEN flagged THEN 'route to manual underwriting / consider risk-based pricing.'
  ELSE 'eligible for standard fast-track processing.' END AS narrative, 'template' AS source
FROM v JOIN d USING (request_id)
