-- Per day of arrival: requests, median and 95th-percentile delay in seconds, longest delay and share over an hour late.
-- key: day
WITH r AS (SELECT DISTINCT * FROM score_requests), d AS (
  SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, (epoch_us(received_at) - epoch_us(requested_at)) / 1e6 AS delay_s FROM r
)
SELECT day, count(*) AS requests, median(delay_s) AS median_delay_s, quantile_cont(delay_s, 0.95) AS p95_delay_s, max(delay_s) AS max_delay_s,
       100.0 * avg(CASE WHEN delay_s > 3600 THEN 1.0 ELSE 0.0 END) AS late_pct
FROM d GROUP BY day
