-- Distance between each month's requests and the portfolio, per feature.
-- key: month, feature
WITH sides AS (
  SELECT DISTINCT CAST(date_trunc('month', requested_at) AS DATE) AS month, request_id AS id, CASE WHEN age > 100 THEN 100 ELSE age END AS age, annual_income,
         health_score, has_chronic_disease, past_claims_amount, bmi, policy_type
  FROM score_requests
  UNION ALL
  SELECT DISTINCT NULL, customer_id, CASE WHEN age > 100 THEN 100 ELSE age END, annual_income, health_score, has_chronic_disease, past_claims_amount, bmi, policy_type
  FROM policyholders
), numbers AS (
  SELECT month, feature, value FROM (
    SELECT month, unnest([
      {'feature': 'age', 'value': CAST(age AS DOUBLE)}, {'feature': 'annual_income', 'value': annual_income},
      {'feature': 'health_score', 'value': health_score}, {'feature': 'has_chronic_disease', 'value': CAST(has_chronic_disease AS DOUBLE)},
      {'feature': 'past_claims_amount', 'value': past_claims_amount}, {'feature': 'bmi', 'value': bmi}], recursive := true)
    FROM sides)
  WHERE value IS NOT NULL AND NOT isnan(value)
), months AS (
  SELECT month, count(*) AS requests FROM sides WHERE month IS NOT NULL GROUP BY month
), points AS (
  SELECT m.month, v.feature, v.value FROM months m, (SELECT DISTINCT feature, value FROM numbers) v
), shares AS (
  SELECT p.month, p.feature,
         sum(coalesce(r.n, 0)) OVER up / nullif(sum(coalesce(r.n, 0)) OVER every, 0) AS request_share,
         sum(coalesce(h.n, 0)) OVER up / nullif(sum(coalesce(h.n, 0)) OVER every, 0) AS portfolio_share
  FROM points p
  LEFT JOIN (SELECT month, feature, value, count(*) AS n FROM numbers GROUP BY ALL) r USING (month, feature, value)
  LEFT JOIN (SELECT feature, value, count(*) AS n FROM numbers WHERE month IS NULL GROUP BY ALL) h USING (feature, value)
  WINDOW every AS (PARTITION BY p.month, p.feature), up AS (PARTITION BY p.month, p.feature ORDER BY p.value)
), levels AS (
  SELECT m.month, l.policy_type,
         count(s.id) FILTER (s.month = m.month) AS r, count(s.id) FILTER (s.month IS NULL) AS h
  FROM months m, (SELECT DISTINCT policy_type FROM sides WHERE policy_type IS NOT NULL) l
  JOIN sides s ON s.policy_type = l.policy_type
  GROUP BY ALL
), distances AS (
  SELECT month, feature, max(abs(request_share - portfolio_share)) AS distance FROM shares GROUP BY ALL
  UNION ALL
  SELECT month, 'policy_type', sum(abs(r / nullif(rs, 0) - h / nullif(hs, 0))) / 2
  FROM (SELECT *, sum(r) OVER (PARTITION BY month) AS rs, sum(h) OVER (PARTITION BY month) AS hs FROM levels) GROUP BY month
), missing AS (
  SELECT month, feature, requests, missing_pct FROM (
    SELECT month, count(*) AS requests, unnest([
      {'feature': 'age', 'missing_pct': 100.0 * count(*) FILTER (age IS NULL) / count(*)},
      {'feature': 'annual_income', 'missing_pct': 100.0 * count(*) FILTER (isnan(coalesce(annual_income, 'nan'))) / count(*)},
      {'feature': 'health_score', 'missing_pct': 100.0 * count(*) FILTER (isnan(coalesce(health_score, 'nan'))) / count(*)},
      {'feature': 'has_chronic_disease', 'missing_pct': 100.0 * count(*) FILTER (has_chronic_disease IS NULL) / count(*)},
      {'feature': 'past_claims_amount', 'missing_pct': 100.0 * count(*) FILTER (isnan(coalesce(past_claims_amount, 'nan'))) / count(*)},
      {'feature': 'bmi', 'missing_pct': 100.0 * count(*) FILTER (isnan(coalesce(bmi, 'nan'))) / count(*)},
      {'feature': 'policy_type', 'missing_pct': 100.0 * count(*) FILTER (policy_type IS NULL) / count(*)}], recursive := true)
    FROM sides WHERE month IS NOT NULL GROUP BY month)
)
SELECT month, feature, requests, missing_pct, distance FROM missing LEFT JOIN distances USING (month, feature)
