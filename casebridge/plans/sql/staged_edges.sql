-- Edges in both directions, with the person and concept at each end.
WITH forward AS (
    SELECT 13 AS domain_concept_id_1, drug_exposure_id AS fact_id_1,
           27 AS domain_concept_id_2, observation_id AS fact_id_2,
           45754811 AS relationship_concept_id,
           e.person_id AS person_id_1, drug_concept_id AS concept_id_1,
           o.person_id AS person_id_2, observation_concept_id AS concept_id_2
    FROM exposure_facts e JOIN observation_facts o USING (patient)
    WHERE qualifier_concept_id = 44788367
    UNION ALL
    SELECT 13, drug_exposure_id, 19, condition_occurrence_id, 44818734,
           e.person_id, drug_concept_id, c.person_id, condition_concept_id
    FROM exposure_facts e JOIN condition_facts c USING (line)
)
SELECT * FROM forward
UNION ALL
SELECT domain_concept_id_2, fact_id_2, domain_concept_id_1, fact_id_1,
       if(domain_concept_id_2 = 27, 45754810, 44818832),
       person_id_2, concept_id_2, person_id_1, concept_id_1
FROM forward
