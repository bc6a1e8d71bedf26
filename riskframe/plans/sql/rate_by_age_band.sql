-- Customers and high-risk percentage per half-open age band of the capped age.
-- key: band
WITH portfolio AS (
  SELECT * FROM policyholders QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
), clean AS (
  SELECT customer_id, CAST(CASE WHEN age > 100 THEN 100 ELSE age END AS INTEGER) AS age, annual_income,
         health_score, has_chronic_disease, past_claims_amount, bmi, policy_type, is_high_risk
  FROM portfolio
), b AS (SELECT * FROM (VALUES ('18-40', 18, 40), ('40-60', 40, 60), ('60-100', 60, 100)) t(band, band_lo, band_hi))
SELECT band, CAST(band_lo AS INTEGER) AS band_lo, CAST(band_hi AS INTEGER) AS band_hi, count(*) AS customers, 100.0 * avg(is_high_risk) AS rate_pct
FROM clean JOIN b ON age >= band_lo AND age < band_hi GROUP BY band, band_lo, band_hi
