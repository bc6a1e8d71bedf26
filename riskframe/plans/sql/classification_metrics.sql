-- Accuracy, precision, recall and F1 of the positive class at 0.5.
-- key: none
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
), c AS (SELECT count(*) FILTER (WHERE score < 0.5 AND is_high_risk = 0) AS tn, count(*) FILTER (WHERE score >= 0.5 AND is_high_risk = 0) AS fp,
       count(*) FILTER (WHERE score < 0.5 AND is_high_risk = 1) AS fn, count(*) FILTER (WHERE score >= 0.5 AND is_high_risk = 1) AS tp FROM scored),
m AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall FROM c)
SELECT (tp + tn) / (tp + tn + fp + fn) AS accuracy, precision, recall, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM m
