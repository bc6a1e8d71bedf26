-- Template explanation of every customer's decision at 0.5.
-- key: customer_id
WITH portfolio AS (
  SELECT * FROM policyholders QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
), clean AS (
  SELECT customer_id, CAST(CASE WHEN age > 100 THEN 100 ELSE age END AS INTEGER) AS age, annual_income,
         health_score, has_chronic_disease, past_claims_amount, bmi, policy_type, is_high_risk
  FROM portfolio
), terms AS (
  SELECT term, position, CAST(centre AS DOUBLE) AS centre, CAST(scale AS DOUBLE) AS scale,
         CAST(weight AS DOUBLE) AS weight, CAST(fill_value AS DOUBLE) AS fill_value
  FROM risk_model_terms
), term_values AS (
  SELECT c.customer_id, t.term, t.position, t.weight, t.centre, t.scale,
         CASE WHEN starts_with(t.term, 'policy_type_')
              THEN CASE WHEN c.policy_type = substr(t.term, 13) THEN 1.0 ELSE 0.0 END
              ELSE coalesce(CASE t.term
                WHEN 'age' THEN CAST(c.age AS DOUBLE)
                WHEN 'annual_income' THEN CASE WHEN isnan(c.annual_income) THEN NULL ELSE c.annual_income END
                WHEN 'health_score' THEN CASE WHEN isnan(c.health_score) THEN NULL ELSE c.health_score END
                WHEN 'has_chronic_disease' THEN CAST(c.has_chronic_disease AS DOUBLE)
                WHEN 'past_claims_amount' THEN CASE WHEN isnan(c.past_claims_amount) THEN NULL ELSE c.past_claims_amount END
                WHEN 'bmi' THEN CASE WHEN isnan(c.bmi) THEN NULL ELSE c.bmi END
              END, t.fill_value) END AS value
  FROM clean c, terms t
  WHERE t.term <> 'intercept'
), term_contributions AS (
  SELECT *, weight * (value - centre) / scale AS contribution FROM term_values
), scored AS (
  -- the logit is folded in term order, starting from the intercept
  SELECT c.*, 1.0 / (1.0 + exp(-s.logit)) AS score
  FROM clean c JOIN (
    SELECT customer_id,
           list_reduce(list_prepend((SELECT weight FROM terms WHERE term = 'intercept'), list(contribution ORDER BY position)),
                       lambda a, b: a + b) AS logit
    FROM term_contributions GROUP BY customer_id) s USING (customer_id)
), ranked AS (SELECT customer_id, term, position, value, contribution, row_number() OVER (PARTITION BY customer_id ORDER BY abs(contribution) DESC, position) AS rank FROM term_contributions), d AS (SELECT customer_id, max(term) FILTER (WHERE rank = 1) AS top_driver, max(term) FILTER (WHERE rank = 2) AS second_driver FROM ranked GROUP BY customer_id)
SELECT s.customer_id, CASE WHEN score >= 0.5 THEN 'HIGH-RISK' ELSE 'LOW-RISK' END AS verdict, top_driver, second_driver,
  'This customer is classified **' || CASE WHEN score >= 0.5 THEN 'HIGH-RISK' ELSE 'LOW-RISK' END || '** with a model risk score of **' || CAST(CAST(round_even(score * 100, 0) AS BIGINT) AS VARCHAR)
  || '%** (decision threshold 50%). The score is driven mainly by **' || top_driver || '** and **' || second_driver || '**. Overall the profile sits in the '
  || CASE WHEN score >= 0.5 THEN 'elevated' ELSE 'acceptable' END || ' range. Suggested next step: '
  || CASE WHEN score >= 0.5 THEN 'route to manual underwriting / consider risk-based pricing.' ELSE 'eligible for standard fast-track processing.' END AS narrative,
  'template' AS source FROM scored s JOIN d USING (customer_id)
