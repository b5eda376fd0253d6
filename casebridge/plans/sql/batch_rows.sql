-- Every staged row in one shape, with whether a load accepts it.
SELECT 'location' AS table_name, 0 AS concept_id, true AS accepted FROM staged_location
UNION ALL BY NAME
SELECT 'fact_relationship' AS table_name, relationship_concept_id AS concept_id,
       person_id_1, person_id_2, person_id_1 IS NOT NULL AND person_id_2 IS NOT NULL AS accepted
FROM staged_edges
UNION ALL BY NAME
SELECT *, person_id IS NOT NULL AS accepted
FROM (
    SELECT 'person' AS table_name, gender_concept_id AS concept_id, person_id, NULL::DATE AS day,
           year_of_birth AS amount, NULL::INT AS route
    FROM staged_person
    UNION ALL
    SELECT 'condition_occurrence', condition_concept_id, person_id, condition_start_date, NULL, NULL
    FROM condition_facts
    UNION ALL
    SELECT 'death', death_type_concept_id, person_id, death_date, NULL, NULL FROM death_facts
    UNION ALL
    SELECT 'drug_exposure', drug_concept_id, person_id, drug_exposure_start_date, days_supply,
           route_concept_id
    FROM exposure_facts
    UNION ALL
    SELECT 'observation', observation_concept_id, person_id, observation_date, NULL, NULL
    FROM observation_facts
    UNION ALL
    SELECT 'measurement', measurement_concept_id, person_id, measurement_date, NULL, NULL
    FROM measurement_facts
)
