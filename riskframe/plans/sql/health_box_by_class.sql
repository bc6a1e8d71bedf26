-- Quartiles, 1.5 IQR whiskers and outlier counts of health score per class.
-- key: is_high_risk
WITH portfolio AS (
  SELECT * FROM policyholders QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
), v AS (SELECT is_high_risk, health_score AS x FROM portfolio WHERE health_score IS NOT NULL AND NOT isnan(health_score)),
q AS (SELECT is_high_risk, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM v GROUP BY is_high_risk),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q),
w AS (SELECT f.is_high_risk, min(x) FILTER (WHERE x >= lf) AS whisker_low, max(x) FILTER (WHERE x <= hf) AS whisker_high FROM v JOIN f USING (is_high_risk) GROUP BY f.is_high_risk)
SELECT f.is_high_risk, n, q1, median, q3, whisker_low, whisker_high,
       (SELECT count(*) FROM v WHERE v.is_high_risk = f.is_high_risk AND (x < whisker_low OR x > whisker_high)) AS outliers
FROM f JOIN w USING (is_high_risk)
