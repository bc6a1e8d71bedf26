-- Gaussian kernel density of health score per class on 100 grid points, Scott bandwidth.
-- key: is_high_risk, point
WITH portfolio AS (
  SELECT * FROM policyholders QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
), v AS (SELECT is_high_risk, health_score AS x FROM portfolio WHERE health_score IS NOT NULL AND NOT isnan(health_score)),
s AS (SELECT is_high_risk, count(*) AS n, min(x) AS lo, max(x) AS hi, stddev_samp(x) * pow(count(*), -0.2) AS h FROM v GROUP BY is_high_risk HAVING count(*) >= 2 AND max(x) > min(x)),
g AS (SELECT is_high_risk, CAST(j AS INTEGER) AS point, lo + (j - 1) * (hi - lo) / 99.0 AS gx, n, h FROM s, range(1, 101) r(j))
SELECT g.is_high_risk, g.point, g.gx AS health_score, sum(exp(-((g.gx - v.x) / g.h) * ((g.gx - v.x) / g.h) / 2)) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN v USING (is_high_risk) GROUP BY g.is_high_risk, g.point, g.gx, g.n, g.h
