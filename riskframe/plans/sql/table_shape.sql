-- Stored rows, distinct customers and the column count of the policyholder table.
-- key: none
SELECT count(*) AS rows_read, count(DISTINCT customer_id) AS customers, CAST(9 AS INTEGER) AS n_columns FROM policyholders
