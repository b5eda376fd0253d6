-- What each loaded row says, without generated ids. Placeholders read as the nulls that they replace.
WITH described AS (
    SELECT 'person' AS table_name, person_id, NULL AS domain, NULL AS id,
           to_json(struct_pack(*COLUMNS(* EXCLUDE location_id))) AS record
    FROM (SELECT * FROM staged_person LEFT JOIN staged_location USING (location_id))
    UNION ALL
    SELECT 'condition_occurrence', person_id, 19, condition_occurrence_id,
           to_json(struct_pack(*COLUMNS(* EXCLUDE condition_occurrence_id)))
    FROM staged_condition_occurrence
    UNION ALL
    SELECT 'death', person_id, NULL, NULL, to_json(struct_pack(*COLUMNS(*))) FROM staged_death
    UNION ALL
    SELECT 'drug_exposure', person_id, 13, drug_exposure_id,
           to_json(struct_pack(*COLUMNS(* EXCLUDE (drug_exposure_id, drug_exposure_source_id))))
    FROM staged_drug_exposure
    UNION ALL
    SELECT 'observation', person_id, 27, observation_id,
           to_json(struct_pack(*COLUMNS(* EXCLUDE observation_id)))
    FROM staged_observation
    UNION ALL
    SELECT 'measurement', person_id, NULL, NULL,
           to_json(struct_pack(*COLUMNS(* EXCLUDE measurement_id)))
    FROM staged_measurement
),
stated AS (
    SELECT * EXCLUDE record, replace(record::VARCHAR, '"0001-01-01"', 'null') AS content
    FROM described WHERE person_id IS NOT NULL
)
SELECT table_name, person_id, content FROM stated
UNION ALL
SELECT 'fact_relationship', a.person_id, relationship_concept_id || a.content || b.content
FROM staged_edges
JOIN stated a ON a.domain = domain_concept_id_1 AND a.id = fact_id_1
JOIN stated b ON b.domain = domain_concept_id_2 AND b.id = fact_id_2
