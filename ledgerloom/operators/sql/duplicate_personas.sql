-- Profiles repeated under several ids (normalised name, age, location).
SELECT lower(regexp_replace(trim(full_name), '\s+', ' ', 'g')) AS name_key, age, lower(trim(location)) AS location_key,
       count(DISTINCT user_id) AS n_users, min(user_id) AS first_user_id
FROM personas WHERE full_name IS NOT NULL GROUP BY ALL HAVING count(DISTINCT user_id) >= 2
