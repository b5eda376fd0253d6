-- The smallest gender, birth year and country among each person's rows.
SELECT person_id, min(gender_concept_id) AS gender_concept_id, min(year_of_birth) AS year_of_birth,
       min(location_source_value) AS country
FROM staged_person LEFT JOIN staged_location USING (location_id)
WHERE person_id IS NOT NULL
GROUP BY person_id
