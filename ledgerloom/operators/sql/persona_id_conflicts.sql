-- Ids carrying two or more distinct profiles.
WITH d AS (SELECT DISTINCT * FROM personas),
p AS (SELECT user_id, count(*) AS n_profiles, list_sort(list_distinct(list(full_name))) AS names FROM d GROUP BY user_id HAVING count(*) >= 2)
SELECT p.user_id, r.n_rows, p.n_profiles, p.names FROM p JOIN (SELECT user_id, count(*) AS n_rows FROM personas GROUP BY user_id) r USING (user_id)
