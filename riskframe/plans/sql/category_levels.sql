-- Distinct non-null policy types numbered in byte order.
-- key: position
SELECT CAST(row_number() OVER (ORDER BY policy_type) AS INTEGER) AS position, policy_type FROM (SELECT DISTINCT policy_type FROM policyholders WHERE policy_type IS NOT NULL)
