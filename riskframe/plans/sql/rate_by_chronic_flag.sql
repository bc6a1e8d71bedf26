-- Customers and high-risk percentage with and without chronic disease.
-- key: has_chronic_disease
WITH portfolio AS (
  SELECT * FROM policyholders QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
), f AS (SELECT * FROM (VALUES (1, 'with'), (0, 'without')) t(has_chronic_disease, label))
SELECT CAST(f.has_chronic_disease AS INTEGER) AS has_chronic_disease, f.label, count(p.customer_id) AS customers, 100.0 * avg(p.is_high_risk) AS rate_pct
FROM f LEFT JOIN portfolio p ON p.has_chronic_disease = f.has_chronic_disease GROUP BY f.has_chronic_disease, f.label
