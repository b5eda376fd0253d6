-- Per person and check, the facts that can't be true.
WITH events AS (
    SELECT *
    FROM observation_facts o
    LEFT JOIN person_demographics USING (person_id)
    LEFT JOIN (SELECT person_id, min(death_date) AS died FROM death_facts GROUP BY ALL)
        USING (person_id)
    WHERE qualifier_concept_id = 44788367
)
SELECT person_id, check_name, count(*) AS violations
FROM (
    SELECT person_id, 'end_before_start' AS check_name
    FROM exposure_facts WHERE drug_exposure_end_date < drug_exposure_start_date
    UNION ALL
    SELECT person_id, 'exposure_before_birth'
    FROM exposure_facts JOIN person_demographics USING (person_id)
    WHERE year(drug_exposure_start_date) < year_of_birth
    UNION ALL
    SELECT person_id, 'event_after_death' FROM events WHERE observation_date > died
    UNION ALL
    SELECT person_id, 'event_before_birth' FROM events WHERE year(observation_date) < year_of_birth
    UNION ALL
    SELECT person_id, 'age_over_120' FROM events WHERE year(observation_date) - year_of_birth > 120
    UNION ALL
    SELECT person_id, 'weight_out_of_range' FROM weights_in_kilograms WHERE kg < 0.2 OR kg > 650
)
WHERE person_id IS NOT NULL
GROUP BY ALL
