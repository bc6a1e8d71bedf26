-- High-risk rate per policy type among customers aged 40 to 80 (capped age)
-- key: policy_type
-- with a health score between 0 and 60, both ends inclusive.
WITH portfolio AS (
  SELECT * FROM policyholders
  QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
), cohort AS (
  SELECT CASE WHEN age > 100 THEN 100 ELSE age END AS age, health_score, policy_type, is_high_risk
  FROM portfolio
)
SELECT policy_type,
       count(*) AS customers,
       CAST(sum(is_high_risk) AS BIGINT) AS high_risk,
       100.0 * sum(is_high_risk) / count(*) AS rate_pct
FROM cohort
WHERE age BETWEEN 40 AND 80 AND health_score BETWEEN 0 AND 60 AND policy_type IS NOT NULL
GROUP BY policy_type
