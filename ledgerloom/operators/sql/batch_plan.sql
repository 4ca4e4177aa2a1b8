-- Request batches per persona run.
WITH r AS (SELECT run_id, num_users, batch_size, least(batch_size, num_users) AS b FROM runs
           WHERE stage IN ('personas', 'all') AND num_users > 0 AND batch_size > 0)
SELECT run_id, g AS batch_no, g * b AS start, CAST(least(b, num_users - g * b) AS INTEGER) AS n, batch_size
FROM r, LATERAL generate_series(0, CAST(ceil(num_users / b::DOUBLE) AS BIGINT) - 1) t(g)
