-- Policy dummies of each request with the portfolio's levels, first dropped.
-- key: request_id, column
WITH lv AS (SELECT policy_type AS level, row_number() OVER (ORDER BY policy_type) AS pos FROM (SELECT DISTINCT policy_type FROM policyholders WHERE policy_type IS NOT NULL)),
r AS (SELECT DISTINCT request_id, policy_type FROM score_requests)
SELECT r.request_id, 'policy_type_' || lv.level AS column, CASE WHEN r.policy_type = lv.level THEN 1.0 ELSE 0.0 END AS value FROM r CROSS JOIN lv WHERE lv.pos > 1
