-- Sixty equal-width bins of income and claims from minimum to maximum, empty bins kept.
-- key: column_name, bin
WITH portfolio AS (
  SELECT * FROM policyholders QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
), v AS (
  SELECT 'annual_income' AS column_name, annual_income AS x FROM portfolio WHERE annual_income IS NOT NULL AND NOT isnan(annual_income)
  UNION ALL SELECT 'past_claims_amount' AS column_name, past_claims_amount AS x FROM portfolio WHERE past_claims_amount IS NOT NULL AND NOT isnan(past_claims_amount)
), b0 AS (SELECT column_name, min(x) AS lo0, max(x) AS hi0 FROM v GROUP BY column_name),
b AS (SELECT column_name, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0),
w AS (SELECT column_name, lo, (hi - lo) / 60.0 AS w FROM b),
c AS (SELECT v.column_name, CAST(least(greatest(floor((x - lo) / w) + 1, 1), 60) AS INTEGER) AS bin, count(*) AS n
      FROM v JOIN w USING (column_name) GROUP BY ALL),
g AS (SELECT column_name, lo, w, CAST(bin AS INTEGER) AS bin FROM w, range(1, 61) r(bin))
SELECT g.column_name, g.bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper, coalesce(c.n, 0) AS count
FROM g LEFT JOIN c USING (column_name, bin)
