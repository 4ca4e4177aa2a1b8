-- Identity rows without income labels.
SELECT full_name, age, gender, location, ethnicity, user_id FROM personas
