-- Plausible weights per gender and decade of birth.
SELECT gender_concept_id, year_of_birth // 10 * 10 AS birth_decade, count(*) AS weights,
       avg(kg::DOUBLE) AS mean_kg, stddev_samp(kg::DOUBLE) AS stddev_kg,
       median(kg::DOUBLE) AS median_kg
FROM weights_in_kilograms LEFT JOIN person_demographics USING (person_id)
WHERE person_id IS NOT NULL AND kg BETWEEN 0.2 AND 650
GROUP BY ALL
