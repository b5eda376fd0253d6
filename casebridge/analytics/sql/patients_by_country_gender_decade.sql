-- Patients per country, gender and decade of birth.
SELECT location_source_value AS country, gender_concept_id,
       year_of_birth // 10 * 10 AS birth_decade,
       count(DISTINCT person_id) AS patients,
       patients / sum(patients) OVER (PARTITION BY country) AS country_share
FROM staged_person LEFT JOIN staged_location USING (location_id)
WHERE person_id IS NOT NULL
GROUP BY country, gender_concept_id, birth_decade
