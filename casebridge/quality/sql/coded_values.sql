-- Every coded source value of the staged tables, with its concept.
SELECT 'gender' AS field_name, person_id, gender_source_value AS source_value,
       gender_concept_id AS concept_id
FROM staged_person
UNION ALL SELECT 'drug', person_id, drug_source_value, drug_concept_id FROM exposure_facts
UNION ALL SELECT 'route', person_id, route_source_value, route_concept_id FROM exposure_facts
UNION ALL SELECT 'weight_unit', person_id, unit_source_value, unit_concept_id FROM measurement_facts
UNION ALL
SELECT 'indication', person_id, condition_source_value, condition_concept_id FROM condition_facts
UNION ALL
SELECT if(qualifier_concept_id = 44788367, 'reaction', 'outcome'), person_id,
       observation_source_value, observation_concept_id
FROM observation_facts
