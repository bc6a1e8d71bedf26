-- Cost-optimal threshold of every cohort filter under every cost pair, lowest threshold on ties.
-- key: cohort_id, setting_id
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
), members AS (SELECT f.cohort_id, s.* FROM scored s JOIN cohort_filters f ON s.age >= f.age_min AND s.age <= f.age_max AND s.health_score >= f.health_min AND s.health_score <= f.health_max), t AS (SELECT k / 100.0 AS threshold FROM range(5, 96) r(k)),
sw AS (SELECT m.cohort_id, t.threshold, count(*) FILTER (WHERE m.score < t.threshold AND m.is_high_risk = 1) AS fn,
       count(*) FILTER (WHERE m.score >= t.threshold AND m.is_high_risk = 0) AS fp FROM members m CROSS JOIN t GROUP BY m.cohort_id, t.threshold),
c AS (SELECT sw.cohort_id, g.setting_id, g.cost_fn, g.cost_fp, sw.threshold, sw.fn, sw.fp, g.cost_fn * sw.fn + g.cost_fp * sw.fp AS cost,
      row_number() OVER (PARTITION BY sw.cohort_id, g.setting_id ORDER BY g.cost_fn * sw.fn + g.cost_fp * sw.fp, sw.threshold) AS r FROM sw CROSS JOIN cost_grid g)
SELECT cohort_id, setting_id, cost_fn, cost_fp, threshold AS best_threshold, cost AS min_cost, fn, fp, threshold - 0.5 AS gap_to_default FROM c WHERE r = 1
