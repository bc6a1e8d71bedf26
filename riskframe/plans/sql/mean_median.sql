-- Mean and exact median of valid annual incomes.
-- key: none
WITH portfolio AS (
  SELECT * FROM policyholders QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
), v AS (SELECT annual_income AS x FROM portfolio WHERE annual_income IS NOT NULL AND NOT isnan(annual_income))
SELECT count(*) AS n, avg(x) AS mean, median(x) AS median, avg(x) - median(x) AS difference FROM v
