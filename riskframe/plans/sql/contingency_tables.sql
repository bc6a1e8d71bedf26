-- Customers by policy type and label and by chronic flag and label, zero cells kept.
-- key: column_name, level, is_high_risk
WITH portfolio AS (
  SELECT * FROM policyholders QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
), v AS (
  SELECT 'policy_type' AS column_name, policy_type AS level, is_high_risk FROM portfolio WHERE policy_type IS NOT NULL
  UNION ALL SELECT 'has_chronic_disease', CAST(has_chronic_disease AS VARCHAR), is_high_risk FROM portfolio WHERE has_chronic_disease IS NOT NULL
),
cells AS (SELECT DISTINCT column_name, level FROM v), labels AS (SELECT DISTINCT is_high_risk FROM portfolio WHERE is_high_risk IS NOT NULL)
SELECT c.column_name, c.level, CAST(l.is_high_risk AS INTEGER) AS is_high_risk, count(v.column_name) AS count
FROM cells c CROSS JOIN labels l LEFT JOIN v ON v.column_name = c.column_name AND v.level = c.level AND v.is_high_risk = l.is_high_risk
GROUP BY c.column_name, c.level, l.is_high_risk
