-- Customers, share and percentage per label value.
-- key: is_high_risk
WITH portfolio AS (
  SELECT * FROM policyholders QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
)
SELECT is_high_risk, count(*) AS customers, count(*) / (SELECT count(*) FROM portfolio) AS share,
       100.0 * count(*) / (SELECT count(*) FROM portfolio) AS pct
FROM portfolio GROUP BY is_high_risk
